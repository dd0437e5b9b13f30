"""A small worked example through the whole pipeline, values checked by hand.

All rows below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from enrolscope.plans import catalog

TS = dt.datetime(2025, 6, 5, 10, 0, 0)
ENROLMENT = [
    ("01-03-2025", "Tamilnadu", "Chennai", "600001", 20, 60, 20),
    ("01-04-2025", "Tamil Nadu", "CHENNAI", "600002", 30, 50, 20),
    ("01-03-2025", "Tamil Nadu", "Namakkal *", "637001", 80, 20, 0),
    ("01-03-2025", "Bihar", "Aurangabad", "824101", 10, 80, 10),
    ("01-04-2025", "Maharashtra", "Aurangabad", "431001", 60, 30, 10),
    ("31-02-2025", "Goa", "North Goa", "403506", 5, 5, None),
    ("01-03-2025", "orissa", "Puri", "752001", 9, 9, 9),
    ("01-03-2025", "Goa", "*", "403506", 9, 9, 9),
]
DEMOGRAPHIC = [
    ("01-03-2025", "Tamil Nadu", "Chennai", "600001", 40, 60),
    ("01-03-2025", "Tamil Nadu", "Namakkal *", "637001", 30, 70),
    ("01-03-2025", "Bihar", "Aurangabad", "824101", 100, 200),
]
BIOMETRIC = [
    ("01-03-2025", "Tamil Nadu", "Chennai", "600001", 50, 50),
    ("01-03-2025", "Bihar", "Aurangabad", "824101", 400, 200),
    ("01-04-2025", "Maharashtra", "Aurangabad", "431001", 70, 30),
    ("01-05-2025", "Goa", "South Goa", "403704", 25, 25),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")
    text = "date string, state string, district string, pincode string"

    def fact(rows, measures, name):
        cols = ", ".join(f"{m} long" for m in measures)
        df = spark.createDataFrame(rows, f"{text}, {cols}").withColumn(
            "source_file", F.lit(f"{name}_202506_000000.csv")).withColumn("received_at", F.lit(TS))
        df.write.parquet(str(root / f"{name}.parquet"))

    fact(ENROLMENT, ["age_0_5", "age_5_17", "age_18_greater"], "enrolment_counts")
    fact(DEMOGRAPHIC, ["demo_age_5_17", "demo_age_17_"], "demographic_update_counts")
    fact(BIOMETRIC, ["bio_age_5_17", "bio_age_17_"], "biometric_update_counts")
    spark.createDataFrame([(1, "A", "Municipal Council", 1, "S", 1, "D", p) for p in ["600001", "824101", "431001.0"]],
                          "localBodyCode long, localBodyNameEnglish string, localBodyTypeName string, stateCode int, "
                          "stateNameEnglish string, districtCode int, districtNameEnglish string, pincode string"
                          ).write.parquet(str(root / "urban_local_bodies.parquet"))
    spark.createDataFrame([(1, "S", 1, "D", 1, "SD", i, "V", p, "s-rural.csv")
                           for i, p in enumerate(["600001", "600002", "637001", "637001", "NA", None])],
                          "stateCode int, stateNameEnglish string, districtCode int, districtNameEnglish string, "
                          "subdistrictCode int, subdistrictNameEnglish string, villageCode long, "
                          "villageNameEnglish string, pincode string, source_file string"
                          ).write.parquet(str(root / "rural_villages.parquet"))
    spark.createDataFrame([("Chennai", "4"), ("Namakkal", "2")], "District string, Count string").write.parquet(
        str(root / "centre_zones.parquet"))
    return str(root)


def _by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_update_ratios(spark, folder):
    rows = _by_key(catalog.district_update_ratios(spark, folder), "state", "district_clean")
    assert set(rows) == {("Bihar", "aurangabad"), ("Goa", "north goa"), ("Goa", "south goa"),
                         ("Maharashtra", "aurangabad"), ("Tamil Nadu", "chennai"), ("Tamil Nadu", "namakkal ")}
    bihar = rows[("Bihar", "aurangabad")]
    assert (bihar.total_enrolments, bihar.total_demographic_updates, bihar.total_biometric_updates) == (100, 300, 600)
    assert bihar.total_update_ratio == 9 and bihar.update_mix == "Biometric-led"
    assert rows[("Goa", "south goa")].update_mix == "Demographic-led"
    assert rows[("Goa", "south goa")].total_update_ratio == 0
    assert rows[("Tamil Nadu", "chennai")].update_mix == "Demographic-led"
    assert rows[("Goa", "north goa")].total_enrolments == 10


def test_kpis_and_balance(spark, folder):
    k = catalog.service_kpis(spark, folder).first()
    assert (k.districts, k.states, k.months) == (4, 4, 2)
    assert (k.total_enrolments, k.total_demographic_updates, k.total_biometric_updates) == (510, 500, 850)
    assert k.biometric_dominant_months == 2
    bal = _by_key(catalog.monthly_service_balance(spark, folder), "month")
    assert (bal[("2025-03",)].total_enrolments, bal[("2025-03",)].total_biometric_updates) == (300, 700)
    assert bal[("2025-03",)].service_balance == pytest.approx(-0.4)
    assert bal[("2025-04",)].update_share == pytest.approx(1 / 3)
    assert bal[("2025-05",)].service_balance == pytest.approx(-1.0)


def test_hotspots(spark, folder):
    rows = catalog.update_hotspots(spark, folder).collect()
    assert [(r.state, r.district_clean) for r in rows] == [("Bihar", "aurangabad")]
    assert rows[0].threshold == pytest.approx(7.0)


def test_watchlist(spark, folder):
    rows = _by_key(catalog.exclusion_watchlist(spark, folder), "state", "district_clean", "area_type")
    assert len(rows) == 5
    flagged = [k for k, r in rows.items() if r.hidden_exclusion_flag == "Watchlist"]
    assert flagged == [("Bihar", "aurangabad", "Urban")]


def test_capacity(spark, folder):
    rows = _by_key(catalog.centre_load(spark, folder), "district_clean")
    assert rows[("chennai",)].service_load_per_centre == 100
    assert rows[("namakkal ",)].centre_count == 0 and rows[("namakkal ",)].service_load_per_centre == 0
    p = catalog.capacity_pressure(spark, folder).first()
    assert p.threshold == pytest.approx(120.710678, abs=1e-6) and p.districts_above == 0


def test_low_childhood_trend_conflates_namesakes(spark, folder):
    rows = _by_key(catalog.low_childhood_trend(spark, folder, min_total=0, n=1), "month")
    assert {k[0]: r.age_0_5 for k, r in rows.items()} == {"2025-03": 10, "2025-04": 60}


def test_rejects_account_for_every_line(spark, folder):
    rejects = catalog.cleaning_rejects(spark, folder).where(F.col("fact") == "enrolment").collect()
    assert sorted(r.reason for r in rejects) == ["district", "state"]
    assert catalog.prepare_enrolment_facts(spark, folder).count() + len(rejects) == len(ENROLMENT)


def test_highlights(spark, folder):
    rows = _by_key(catalog.executive_highlights(spark, folder), "highlight")
    assert rows[("top_update_hotspot",)].district_clean == "aurangabad"
    assert rows[("highest_centre_load",)].district_label == "Chennai"
