"""The shared district-month rollup.

Measures are additive, so each prepared fact is reduced once to
``(fact, month, state, district_clean, area_type)``.  Every descriptive
analysis reads this table instead of the facts; at scale the facts are scanned
and shuffled once (as partial aggregates) and everything after that works on a
table the size of districts x months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolscope.sources.extracts import FACTS

ROLLUP_KEYS = ["fact", "month", "state", "district_clean", "area_type"]
ROLLUP_COLUMNS = ROLLUP_KEYS + ["lines", "first_date", "last_date", "band_0_5", "band_5_17", "band_adult"]

ROLLUP_SCHEMA = ("fact string, month string, state string, district_clean string, area_type string, lines long, "
                 "first_date date, last_date date, band_0_5 long, band_5_17 long, band_adult long")


def with_bands(lines: DataFrame, fact: str) -> DataFrame:
    """Lines of one fact with ``fact`` and its measures under the names that all facts share."""
    spec = FACTS[fact]
    bands = {"band_0_5": spec.band_0_5, "band_5_17": spec.band_5_17, "band_adult": spec.band_adult}
    return lines.select(F.lit(fact).alias("fact"), *[c for c in lines.columns if c not in spec.measures], *[
        (F.col(measure) if measure else F.lit(None).cast("bigint")).alias(band) for band, measure in bands.items()])


def aggregate_bands(banded: DataFrame) -> DataFrame:
    """Group fact lines in the common band layout by the rollup key."""
    agg = banded.groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("band_0_5").alias("band_0_5"),
        F.sum("band_5_17").alias("band_5_17"),
        F.sum("band_adult").alias("band_adult"),
    )
    return agg.select(
        *ROLLUP_KEYS, "lines", "first_date", "last_date",
        F.when(F.col("fact") == "enrolment", F.coalesce(F.col("band_0_5"), F.lit(0))).alias("band_0_5"),
        F.coalesce(F.col("band_5_17"), F.lit(0)).alias("band_5_17"),
        F.coalesce(F.col("band_adult"), F.lit(0)).alias("band_adult"),
    )


def add_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """New values of the groups in ``changes``, a rollup of further lines, on top of ``current``."""
    both = current.withColumn("changed", F.lit(False)).unionByName(changes.withColumn("changed", F.lit(True)))
    return both.groupBy(*ROLLUP_KEYS).agg(
        F.sum("lines").alias("lines"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        *[F.sum(band).alias(band) for band in ("band_0_5", "band_5_17", "band_adult")], F.max("changed").alias("changed"),
    ).where("changed").drop("changed")


def banded_facts(prepared: dict[str, DataFrame]) -> DataFrame:
    """All prepared facts in one layout: ``band_0_5, band_5_17, band_adult``."""
    return reduce(DataFrame.unionByName, [
        with_bands(df, fact).select("fact", "month", "state", "district_clean", "area_type", "date", "band_0_5", "band_5_17", "band_adult")
        for fact, df in prepared.items()])


def district_month_rollup(prepared: dict[str, DataFrame]) -> DataFrame:
    """One row per fact, month, state, district key and area type with line count,
    date range and band sums (an all-null sum is 0; ``band_0_5`` is null for updates)."""
    return aggregate_bands(banded_facts(prepared))


def fact_rows(rollup: DataFrame, fact: str) -> DataFrame:
    return rollup.where(F.col("fact") == fact)
