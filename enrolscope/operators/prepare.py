"""Cleaning of the raw extracts into prepared facts, dimensions and rejects.

The fact preparation is a narrow pipeline (project, filter) plus one join to
the pincode area dimension; the facts themselves are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolscope.functions.cleaning import (
    canonical_state,
    decimal_code,
    decimal_value,
    district_key,
    has_district_key,
    location_label,
    month_bucket,
    parse_service_date,
)
from enrolscope.functions.constants import AREA_RURAL, AREA_UNKNOWN, AREA_URBAN
from enrolscope.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast
from enrolscope.sources.extracts import FACTS


def prepared_columns(fact: str) -> list[str]:
    """Column order of a prepared fact table."""
    return ["date", "state", "district", "pincode", *FACTS[fact].measures, "month", "district_clean",
            "area_type", "source_file", "received_at"]


def clean_state_names(*raw_extracts: DataFrame) -> DataFrame:
    """Each distinct raw state text of the extracts and its canonical name (or null)."""
    states = reduce(DataFrame.unionByName, [r.select(F.col("state").alias("raw_state")) for r in raw_extracts])
    return states.distinct().select("raw_state", canonical_state(F.col("raw_state")).alias("state"))


def clean_district_names(*raw_extracts: DataFrame) -> DataFrame:
    """Each distinct raw district text of the extracts, its matching key and display label."""
    names = reduce(DataFrame.unionByName, [r.select(F.col("district").alias("raw_district")) for r in raw_extracts])
    keyed = names.distinct().withColumn("district_clean", district_key(F.col("raw_district")))
    return keyed.select("raw_district", "district_clean", location_label(F.col("district_clean")).alias("district_label"))


def pincode_area_map(urban: DataFrame, rural: DataFrame) -> DataFrame:
    """One row per valid directory pincode with its area type; urban wins over rural.

    Both directories are tagged with a priority and reduced in one aggregation, so a
    pincode listed for thousands of villages is combined map-side before the shuffle.
    """
    tagged = urban.select(decimal_code(F.col("pincode")).alias("pincode"), F.lit(0).alias("priority")).unionByName(
        rural.select(decimal_code(F.col("pincode")).alias("pincode"), F.lit(1).alias("priority")))
    best = tagged.where(F.col("pincode").isNotNull()).groupBy("pincode").agg(F.min("priority").alias("priority"))
    return best.select(
        "pincode",
        F.when(F.col("priority") == 0, F.lit(AREA_URBAN)).otherwise(F.lit(AREA_RURAL)).alias("area_type"),
    )


def _cleaned(raw: DataFrame) -> DataFrame:
    """Raw lines with every derived field added but nothing dropped."""
    return (
        raw.withColumn("raw_state", F.col("state"))
        .withColumn("raw_date", F.col("date"))
        .withColumn("date", parse_service_date(F.col("date")))
        .withColumn("state", canonical_state(F.col("raw_state")))
        .withColumn("district_clean", district_key(F.col("district")))
    )


def prepare_facts(raw: DataFrame, area_map: DataFrame, fact: str,
                  max_broadcast_rows: int | None = MAX_BROADCAST_ROWS) -> DataFrame:
    """Prepared fact lines: parsed date and month, canonical state, district key,
    numeric pincode and area type.

    Lines whose state or district does not survive cleaning are dropped; repeated
    lines are kept.  The area dimension is broadcast when its row count is within
    ``max_broadcast_rows``; ``None`` means the caller has already decided (see
    ``bounded_broadcast``) and ``area_map`` is used as given.
    """
    kept = (
        _cleaned(raw)
        .where(F.col("state").isNotNull() & has_district_key(F.col("district")))
        .withColumn("pincode", decimal_code(F.col("pincode")))
        .withColumn("month", month_bucket(F.col("date")))
    )
    dim = area_map if max_broadcast_rows is None else bounded_broadcast(area_map, max_broadcast_rows)
    joined = kept.join(dim, "pincode", "left").withColumn(
        "area_type", F.coalesce(F.col("area_type"), F.lit(AREA_UNKNOWN)))
    return joined.select(*prepared_columns(fact))


def cleaning_flags(raw: DataFrame) -> DataFrame:
    """Raw lines with ``kept`` (state and district survive cleaning) and ``dated``
    (the date parses) flags."""
    cleaned = _cleaned(raw)
    kept = F.col("state").isNotNull() & has_district_key(F.col("district"))
    return cleaned.withColumn("kept", kept).withColumn("dated", F.col("date").isNotNull())


def cleaning_rejects(raws: dict[str, DataFrame]) -> DataFrame:
    """Raw lines that preparation drops, with the fact and the reason ('state' or 'district')."""
    parts = []
    for fact, raw in raws.items():
        cleaned = _cleaned(raw)
        dropped = cleaned.where(F.col("state").isNull() | ~has_district_key(F.col("district")))
        parts.append(dropped.select(
            F.lit(fact).alias("fact"),
            F.when(F.col("state").isNull(), F.lit("state")).otherwise(F.lit("district")).alias("reason"),
            F.col("raw_date").alias("date"),
            F.col("raw_state").alias("state"),
            "district", "pincode", "source_file", "received_at",
        ))
    return reduce(DataFrame.unionByName, parts)


def prepare_centre_zones(zones: DataFrame) -> DataFrame:
    """Published centre counts keyed by district, with unreadable counts as 0."""
    return zones.select(
        district_key(F.col("District")).alias("district_clean"),
        decimal_value(F.col("Count"), default=0.0).alias("centre_count"),
    )
