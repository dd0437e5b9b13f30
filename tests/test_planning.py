"""Hand-made cases for the national analyses and file audits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from enrolscope.operators import audit, capacity, directory

RAW = ("date string, state string, district string, pincode string, bio_age_5_17 long, bio_age_17_ long, "
       "source_file string, received_at timestamp")


def raw_biometric(spark, lines):
    return {"biometric": spark.createDataFrame(lines, RAW)}


def test_audit_tells_repeats_from_redeliveries(spark):
    may, june = dt.datetime(2025, 5, 3), dt.datetime(2025, 6, 3)
    line = ("01-04-2025", "Bihar", "Patna", "800001", 3, None)
    swapped = ("01-04-2025", "Bihar", "Patna", "800001", None, 3)
    lines = [(*line, "biometric_202504_1.csv", may), (*line, "biometric_202504_1.csv", may),
             (*line, "biometric_202505_1.csv", june), (*swapped, "biometric_202505_1.csv", june),
             ("x", "Nowhere", "Patna", "NA", 1, None, "biometric_202504_2.csv", may)]
    rows = {r.source_file: r for r in audit.audit_extract_files(raw_biometric(spark, lines)).collect()}
    first, second, bad = (rows[f"biometric_2025{x}.csv"] for x in ("04_1", "05_1", "04_2"))
    assert (first.lines, first.repeated_lines, first.redelivered_lines, first.empty_measures) == (2, 1, 0, 1)
    assert (second.lines, second.repeated_lines, second.redelivered_lines, second.empty_measures) == (2, 0, 1, 0)
    assert (bad.dropped_lines, bad.undated_lines, bad.bad_pincodes) == (1, 1, 1)


def test_revisions_are_not_late_lines(spark):
    day = dt.datetime(2025, 6, 3)
    lines = [("01-04-2025", "Bihar", "Patna", None, n, None, name, day) for n, name in (
        (1, "biometric_202504_1.csv"), (2, "biometric_202505_1.csv"), (4, "biometric_202505_rev1.csv"), (8, "upload.csv"))]
    row = audit.revision_impact(raw_biometric(spark, lines)).first()
    assert (row.first_total, row.late_total, row.revision_total, row.final_total) == (9, 2, 4, 15)
    assert row.change_share == pytest.approx(6 / 9)


@pytest.mark.parametrize("name, folded", [
    ("Kāmrūp & Nagar", "kamrupandnagar"), ("Naagpoor, near the station", "nagpur"), ("Sheekhar-pur", "shikharpur"), ("*", "")])
def test_folded_names(spark, name, folded):
    assert spark.range(1).select(directory.folded_name(F.lit(name))).first()[0] == folded


@pytest.mark.parametrize("demand, centres, threshold, missing", [
    (100, 2.0, 10.0, 8), (100, 10.0, 10.0, 0), (0, 0.0, 10.0, 1), (0, 3.0, 10.0, 0), (101, 0.0, 10.0, 11),
    (100, 1.0, 0.0, None), (100, 1.0, None, None)])
def test_missing_centres(spark, demand, centres, threshold, missing):
    values = spark.createDataFrame([(demand, centres, threshold)], "d long, c double, t double")
    assert values.select(capacity.missing_centres(F.col("d"), F.col("c"), F.col("t"))).first()[0] == missing


def panel_rows(spark, last_value):
    rows = [(f"2025-{m:02d}", "Bihar", d, last_value if m == 8 else 10 * m) for d in ("patna", "gaya") for m in range(1, 9)]
    rows += [("2025-08", "Bihar", "new", 5), ("2025-01", "Bihar", "gone", 5)]
    return spark.createDataFrame(rows, "month string, state string, district_clean string, bio_age_5_17 long")


def test_forecast_beats_one_value_for_all(spark, data_root):
    from enrolscope.plans import catalog

    rows = catalog.next_month_forecast(spark, f"{data_root}/sf0.01").toPandas()
    observed = rows["bio_age_5_17"]
    error = (rows["backtest_bio_age_5_17"] - observed).abs().mean()
    assert len(rows) >= 100 and error <= (observed - observed.median()).abs().mean()
