"""Enrolment coverage: age-band shares per district and state, and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolscope.functions.cleaning import location_label, safe_ratio, state_geo_name
from enrolscope.operators.rollup import fact_rows

AGES = ["age_0_5", "age_5_17", "age_18_greater"]


def enrolment_bands(rollup: DataFrame, *keys: str) -> DataFrame:
    """Enrolment age-band sums and their total per ``keys``."""
    sums = fact_rows(rollup, "enrolment").groupBy(*keys).agg(
        F.sum("band_0_5").alias("age_0_5"),
        F.sum("band_5_17").alias("age_5_17"),
        F.sum("band_adult").alias("age_18_greater"),
    )
    return sums.withColumn("total_enrolments", F.col("age_0_5") + F.col("age_5_17") + F.col("age_18_greater"))


def district_age_shares(rollup: DataFrame) -> DataFrame:
    """Enrolments per district by age band and each band's share of the total."""
    d = enrolment_bands(rollup, "state", "district_clean")
    return d.select(
        "state", "district_clean", *AGES, "total_enrolments",
        safe_ratio(F.col("age_0_5"), F.col("total_enrolments")).alias("share_0_5"),
        safe_ratio(F.col("age_5_17"), F.col("total_enrolments")).alias("share_5_17"),
        safe_ratio(F.col("age_18_greater"), F.col("total_enrolments")).alias("share_18_greater"),
    )


def state_age_shares(rollup: DataFrame) -> DataFrame:
    """Enrolments per state with early (0-5) and late (5-17) childhood shares."""
    s = enrolment_bands(rollup, "state")
    return s.select(
        "state", *AGES, "total_enrolments",
        safe_ratio(F.col("age_0_5"), F.col("total_enrolments")).alias("early_childhood_share"),
        safe_ratio(F.col("age_5_17"), F.col("total_enrolments")).alias("late_childhood_share"),
        state_geo_name(F.col("state")).alias("state_geo"),
    )


def coverage_view(shares: DataFrame, state: str | None = None, min_total: int = 100) -> DataFrame:
    """District shares of one state (all when ``None``) with at least ``min_total`` enrolments."""
    view = shares.where(F.col("total_enrolments") >= min_total)
    return view if state is None else view.where(F.col("state") == state)


def ranked(df: DataFrame, n: int, *order) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` with their 1-based ``rank``.

    The limit runs first as a distributed top-k, so the numbering window sees at most
    ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def age_share_matrix(shares: DataFrame, state: str | None = None, min_total: int = 100,
                     top_n: int = 12) -> DataFrame:
    """Shares of the districts with the lowest 0-5 share; ``2 * top_n`` of them, clamped to 10..40."""
    n = min(max(2 * top_n, 10), 40)
    view = coverage_view(shares, state, min_total)
    return (view.orderBy("share_0_5", "state", "district_clean").limit(n)
            .select("state", "district_clean", "share_0_5", "share_5_17", "share_18_greater"))


def lowest_coverage_districts(shares: DataFrame, state: str | None = None, min_total: int = 100,
                              n: int = 12) -> DataFrame:
    """The ``n`` districts of the view with the lowest 0-5 share, labelled."""
    view = coverage_view(shares, state, min_total)
    top = ranked(view, n, F.col("share_0_5"), F.col("state"), F.col("district_clean"))
    return top.select("rank", "state", "district_clean", location_label(F.col("district_clean")).alias("district_label"),
                      "total_enrolments", "share_0_5", "share_5_17", "share_18_greater")


def top_late_childhood_states(state_shares: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` states with the highest late-childhood share, always national."""
    top = ranked(state_shares, n, F.col("late_childhood_share").desc(), F.col("state"))
    return top.select("rank", "state", "late_childhood_share", "early_childhood_share")


def low_childhood_trend(rollup: DataFrame, shares: DataFrame, state: str | None = None,
                        min_total: int = 100, n: int = 12) -> DataFrame:
    """Monthly 0-5 enrolments of the districts with the lowest 0-5 share in the view.

    Districts are matched by key alone, so a namesake in another state counts when no
    state is chosen.
    """
    view = coverage_view(shares, state, min_total)
    picked = view.orderBy("share_0_5", "state", "district_clean").limit(n).select("district_clean")
    rows = fact_rows(rollup, "enrolment").where(F.col("month").isNotNull())
    if state is not None:
        rows = rows.where(F.col("state") == state)
    # ``picked`` holds at most n rows, so broadcasting it is bounded by the parameter.
    matched = rows.join(F.broadcast(picked), "district_clean", "left_semi")
    return matched.groupBy("month").agg(F.sum("band_0_5").alias("age_0_5")).select("month", "age_0_5")


def mean_early_share(shares: DataFrame, state: str | None = None, min_total: int = 100) -> DataFrame:
    """Unweighted mean 0-5 share over the view's districts (0 for an empty view)."""
    view = coverage_view(shares, state, min_total)
    return view.agg(
        F.coalesce(F.avg("share_0_5"), F.lit(0.0)).alias("mean_share_0_5"),
        F.count(F.lit(1)).alias("districts"),
    )
