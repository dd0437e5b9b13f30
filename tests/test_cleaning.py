"""Hand-worked cases for the cleaning expressions."""

import datetime as dt
import itertools
from unittest import mock

import pytest
from pyspark.sql import functions as F

from enrolscope.functions import cleaning
from enrolscope.operators.prepare import prepare_facts
from enrolscope.sources.extracts import FACTS, extract_schema


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("01-03-2025", dt.date(2025, 3, 1)), ("1-3-2025", dt.date(2025, 3, 1)), ("29-02-2024", dt.date(2024, 2, 29)),
    ("31-02-2025", None), ("2025-03-01", None), ("001-03-2025", None), ("TBD", None), ("", None), (None, None),
])
def test_service_date(spark, text, expected):
    assert _one(spark, cleaning.parse_service_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    (" West   Bengal ", "West Bengal"), ("WESTBENGAL", "West Bengal"), ("west bengal", "West Bengal"),
    ("Orissa", "Odisha"), ("Jammu & Kashmir", "Jammu And Kashmir"), ("Tamilnadu", "Tamil Nadu"),
    ("  Tamil  Nadu ", "Tamil Nadu"), ("orissa", None), ("Andaman & Nicobar Islands", None),
    ("100000", None), ("NA", None), ("", None), (None, None),
])
def test_canonical_state(spark, text, expected):
    assert _one(spark, cleaning.canonical_state, text) == expected


@pytest.mark.parametrize("text,key,label", [
    (" Medchal - Malkajgiri ", "medchal-malkajgiri", "Medchal-malkajgiri"),
    ("A&B", "aandb", "Aandb"),
    ("Namakkal *", "namakkal ", "Namakkal"),
    ("\tNorth  Goa", "north goa", "North Goa"),
    ("Anā Gopabagh", "anā gopabagh", "Anā Gopabagh"),
    ("*", None, ""), ("  ", None, ""), (None, None, ""),
])
def test_district_key_and_label(spark, text, key, label):
    assert _one(spark, cleaning.district_key, text) == key
    assert _one(spark, lambda c: cleaning.location_label(cleaning.district_key(c)), text) == label


def test_location_label_of_raw_text(spark):
    assert _one(spark, cleaning.location_label, "north  goa *") == "North Goa"


@pytest.mark.parametrize("text,expected", [
    ("110001", 110001), ("110001.0", 110001), ("110001.9", 110001), ("-5.5", -5), ("abc", None),
    ("110001d", None), ("999999x", None), ("NA", None), ("", None), (None, None),
])
def test_decimal_code(spark, text, expected):
    assert _one(spark, cleaning.decimal_code, text) == expected


@pytest.mark.parametrize("text,expected", [("24", 24.0), ("24.0", 24.0), ("NA", 0.0), ("", 0.0), (None, 0.0),
                                           ("NaN", 0.0), ("0", 0.0)])
def test_centre_count(spark, text, expected):
    assert _one(spark, lambda c: cleaning.decimal_value(c, 0.0), text) == expected


def test_feature_labels(spark):
    assert _one(spark, cleaning.readable_feature, "age_5_17_lag_1") == "Age 5 17 Lag 1"
    assert _one(spark, cleaning.readable_feature, "bio_age_17__lag_3") == "Bio Age 17  Lag 3"


def test_safe_ratio_and_geo_name(spark):
    df = spark.createDataFrame([(1, 0), (3, 4)], "n long, d long")
    assert [r[0] for r in df.select(cleaning.safe_ratio(F.col("n"), F.col("d"))).collect()] == [0.0, 0.75]
    assert _one(spark, cleaning.state_geo_name, "Jammu And Kashmir") == "Jammu and Kashmir"
    assert _one(spark, cleaning.state_geo_name, "Goa") == "Goa"


def test_the_test_for_a_district_key_agrees_with_the_key(spark):
    names = [None, "", " ", "*", "**", " * ", "* *", "a", "A  b", "\n", "*\n", "*\u00a0", "\u0085", "-", "&", "a ", "\u0130"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(
        "name", cleaning.district_key(F.col("name")).alias("key"), cleaning.has_district_key(F.col("name")).alias("has")).collect()
    assert [r.name for r in rows if r.has != (r.key is not None)] == []


def test_java_compiles_the_code_of_preparation(spark, tmp_path):
    """Methods of 8,000 bytes or more are only interpreted, which takes twice as long."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    schema = extract_schema(FACTS["biometric"])
    session.createDataFrame([("01-03-2025", "Goa", "North Goa", "403001", 1, 2, "a.csv", None)], schema).write.parquet(str(tmp_path / "lines"))
    lines = session.read.schema(schema).parquet(str(tmp_path / "lines"))
    area_map = session.createDataFrame([(403001, "Urban")], "pincode bigint, area_type string")
    plan = prepare_facts(lines, area_map, "biometric")._jdf.queryExecution().executedPlan()
    stages = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package").codegenStringSeq(plan)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) < 8000


def test_usual_forms_are_read_without_date_patterns_and_give_the_same(spark):
    """Date patterns take several times as long as a cast, so only unusual text may need them."""
    pieces = ["a", "B", " ", "  ", "-", "*", "&", "\t", " ", "ā", "\n", "İ"]
    names = ["".join(p) for n in (1, 2, 3, 4) for p in itertools.product(pieces, repeat=n)]
    dates = [f"{d}{sep}{m}{sep}{y}{end}" for d in ("01", "1", "1 ", "30", "31", "٣١") for m in ("02", "2", "12", "13", "00")
             for y in ("0000", "0999", "2024", "9999", "+202") for sep in "-/" for end in ("", "\n", "T")]
    codes = ["403524", "000001", "403524\n", "403524.0", "+40352", " 40352"]
    v = F.col("v")
    edges = F.regexp_replace(F.lower(v), r"(?U)^\s+|\s+$", "")
    dashes = F.regexp_replace(F.replace(F.replace(edges, F.lit("&"), F.lit("and")), F.lit("*"), F.lit("")), r"(?U)\s*-\s*", "-")
    date = F.when(v.rlike("^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"), F.try_to_date(v, "d-M-yyyy"))
    code = F.when(v.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?$"), F.regexp_extract(v, "^[+-]?[0-9]+", 0).try_cast("bigint"))
    for texts, got, expected in (
        (names, cleaning.district_key(v), F.nullif(F.regexp_replace(dashes, r"(?U)\s+", " "), F.lit(""))),
        (dates, cleaning.parse_service_date(v), date),
        (dates, cleaning.month_bucket(cleaning.parse_service_date(v)), F.date_format(date, "yyyy-MM")),
        (codes, cleaning.decimal_code(v), code),
    ):
        assert spark.createDataFrame([(t,) for t in texts], "v string").where(~got.eqNullSafe(expected)).collect() == []
    # With patterns that fail when used, a usual date is still read.
    usual = spark.createDataFrame([("01-03-2025",)], "v string")
    with mock.patch.object(F, "try_to_date", lambda c, _: F.raise_error(F.lit("pattern")).cast("date")), \
            mock.patch.object(F, "date_format", lambda c, _: F.raise_error(F.lit("pattern")).cast("string")):
        assert usual.select(cleaning.month_bucket(cleaning.parse_service_date(v))).first()[0] == "2025-03"


def test_a_district_key_is_worked_out_once(spark):
    keyed = spark.createDataFrame([("Goa",)], "name string").select(cleaning.district_key(F.col("name")).alias("key"))
    assert keyed._jdf.queryExecution().optimizedPlan().toString().count(r"(?U)\s+") == 1
