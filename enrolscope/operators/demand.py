"""Update demand: national balance, district update ratios, hotspots and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolscope.functions.cleaning import location_label, safe_ratio, state_geo_name
from enrolscope.operators.coverage import ranked

SERVICE_METRIC_COLUMNS = [
    "state", "district_clean", "age_0_5", "age_5_17", "age_18_greater", "total_enrolments",
    "demo_age_5_17", "demo_age_17_", "total_demographic_updates", "bio_age_5_17", "bio_age_17_",
    "total_biometric_updates",
]
RATIO_COLUMNS = [
    "state", "district_clean", "age_0_5", "age_5_17", "age_18_greater", "total_enrolments",
    "total_demographic_updates", "total_biometric_updates", "total_updates", "demographic_update_ratio",
    "biometric_update_ratio", "total_update_ratio", "update_mix",
]
HOTSPOT_COLUMNS = [
    "state", "district_clean", "total_enrolments", "total_demographic_updates", "total_biometric_updates",
    "total_updates", "total_update_ratio", "update_mix", "threshold",
]


def _fact_sum(fact: str, band: str):
    return F.coalesce(F.sum(F.when(F.col("fact") == fact, F.col(band))), F.lit(0))


def _fact_total(fact: str):
    total = F.col("band_5_17") + F.col("band_adult")
    if fact == "enrolment":
        total = total + F.col("band_0_5")
    return F.coalesce(F.sum(F.when(F.col("fact") == fact, total)), F.lit(0))


def monthly_service_balance(rollup: DataFrame) -> DataFrame:
    """National enrolments against biometric updates per month.

    One row per non-null month found in either fact; the missing side is 0, and the
    balance and share are null when both are 0.
    """
    monthly = (
        rollup.where(F.col("fact").isin("enrolment", "biometric") & F.col("month").isNotNull())
        .groupBy("month")
        .agg(_fact_total("enrolment").alias("e"), _fact_total("biometric").alias("b"))
    )
    return monthly.select(
        "month",
        F.col("e").alias("total_enrolments"),
        F.col("b").alias("total_biometric_updates"),
        F.try_divide(F.col("e") - F.col("b"), F.col("e") + F.col("b")).alias("service_balance"),
        F.try_divide(F.col("b"), F.col("e") + F.col("b")).alias("update_share"),
    )


def update_dominant_months(balance: DataFrame) -> DataFrame:
    """Number of months whose update share is strictly above one half."""
    return balance.agg(F.count_if(F.col("update_share") > 0.5).alias("months"))


def service_kpis(rollup: DataFrame) -> DataFrame:
    """Headline figures in one row.

    Distinct districts (by key, ignoring state), states and months of enrolment, its
    date range, the three grand totals and the count of months with more biometric
    updates than enrolments.
    """
    balance = monthly_service_balance(rollup)
    dominant = balance.agg(F.count_if(F.col("total_biometric_updates") > F.col("total_enrolments"))).scalar()
    is_e = F.col("fact") == "enrolment"
    return rollup.agg(
        F.count_distinct(F.when(is_e, F.col("district_clean"))).alias("districts"),
        F.count_distinct(F.when(is_e, F.col("state"))).alias("states"),
        F.count_distinct(F.when(is_e, F.col("month"))).alias("months"),
        F.min(F.when(is_e, F.col("first_date"))).alias("date_min"),
        F.max(F.when(is_e, F.col("last_date"))).alias("date_max"),
        _fact_total("enrolment").alias("total_enrolments"),
        _fact_total("demographic").alias("total_demographic_updates"),
        _fact_total("biometric").alias("total_biometric_updates"),
    ).withColumn("biometric_dominant_months", dominant)


def district_service_metrics(rollup: DataFrame) -> DataFrame:
    """All seven age-band measures and the three totals per (state, district)."""
    d = rollup.groupBy("state", "district_clean").agg(
        _fact_sum("enrolment", "band_0_5").alias("age_0_5"),
        _fact_sum("enrolment", "band_5_17").alias("age_5_17"),
        _fact_sum("enrolment", "band_adult").alias("age_18_greater"),
        _fact_sum("demographic", "band_5_17").alias("demo_age_5_17"),
        _fact_sum("demographic", "band_adult").alias("demo_age_17_"),
        _fact_sum("biometric", "band_5_17").alias("bio_age_5_17"),
        _fact_sum("biometric", "band_adult").alias("bio_age_17_"),
    )
    return d.select(
        "state", "district_clean", "age_0_5", "age_5_17", "age_18_greater",
        (F.col("age_0_5") + F.col("age_5_17") + F.col("age_18_greater")).alias("total_enrolments"),
        "demo_age_5_17", "demo_age_17_",
        (F.col("demo_age_5_17") + F.col("demo_age_17_")).alias("total_demographic_updates"),
        "bio_age_5_17", "bio_age_17_",
        (F.col("bio_age_5_17") + F.col("bio_age_17_")).alias("total_biometric_updates"),
    )


def district_update_ratios(metrics: DataFrame) -> DataFrame:
    """Updates per enrolment in every district and whether biometric or demographic updates lead."""
    m = metrics.withColumn("total_updates", F.col("total_demographic_updates") + F.col("total_biometric_updates"))
    demo = safe_ratio(F.col("total_demographic_updates"), F.col("total_enrolments"))
    bio = safe_ratio(F.col("total_biometric_updates"), F.col("total_enrolments"))
    return m.select(
        "state", "district_clean", "age_0_5", "age_5_17", "age_18_greater", "total_enrolments",
        "total_demographic_updates", "total_biometric_updates", "total_updates",
        demo.alias("demographic_update_ratio"),
        bio.alias("biometric_update_ratio"),
        safe_ratio(F.col("total_updates"), F.col("total_enrolments")).alias("total_update_ratio"),
        F.when(bio > demo, F.lit("Biometric-led")).otherwise(F.lit("Demographic-led")).alias("update_mix"),
    )


def mean_plus_sd(df: DataFrame, column: str):
    """Scalar subquery: mean plus sample standard deviation of ``column`` (null below two rows)."""
    return df.select((F.avg(column) + F.stddev_samp(column)).alias("threshold")).scalar()


def hotspot_threshold(ratios: DataFrame, min_enrolments: int = 100):
    """National update-ratio threshold over districts with at least ``min_enrolments``."""
    return mean_plus_sd(ratios.where(F.col("total_enrolments") >= min_enrolments), "total_update_ratio")


def update_hotspots(ratios: DataFrame, min_enrolments: int = 100) -> DataFrame:
    """Eligible districts whose update ratio is strictly above mean + one standard deviation."""
    eligible = ratios.where(F.col("total_enrolments") >= min_enrolments)
    flagged = eligible.withColumn("threshold", hotspot_threshold(ratios, min_enrolments))
    return flagged.where(F.col("total_update_ratio") > F.col("threshold")).select(*HOTSPOT_COLUMNS)


def district_ratio_view(ratios: DataFrame, state: str | None = None, min_total: int = 100) -> DataFrame:
    """District ratios of one state (all when ``None``) with at least ``min_total`` enrolments."""
    view = ratios.where(F.col("total_enrolments") >= min_total)
    if state is not None:
        view = view.where(F.col("state") == state)
    return view.select(
        "state", "district_clean", location_label(F.col("district_clean")).alias("district_label"),
        "total_enrolments", "total_demographic_updates", "total_biometric_updates", "total_update_ratio",
        "update_mix",
    )


def top_update_pressure(ratios: DataFrame, state: str | None = None, min_total: int = 100,
                        n: int = 15) -> DataFrame:
    """Districts of the view above the national hotspot threshold, highest ratio first."""
    threshold = hotspot_threshold(ratios)
    view = ratios.where(F.col("total_enrolments") >= min_total)
    if state is not None:
        view = view.where(F.col("state") == state)
    candidates = view.withColumn("threshold", threshold).where(F.col("total_update_ratio") > F.col("threshold"))
    top = ranked(candidates, n, F.col("total_update_ratio").desc(), F.col("state"), F.col("district_clean"))
    return top.select(
        "rank", "state", "district_clean", location_label(F.col("district_clean")).alias("district_label"),
        "total_enrolments", "total_updates", "total_update_ratio", "update_mix", "threshold",
    )


def state_update_ratios(ratios: DataFrame, min_enrolments: int = 100) -> DataFrame:
    """Updates per enrolment in every state, and its hotspots by its own districts' threshold.

    State ratios are those of the summed totals.  Only districts with ``min_enrolments``
    count for the threshold, which is null below two of them.
    """
    eligible = F.col("total_enrolments") >= min_enrolments
    ratio = F.when(eligible, F.col("total_update_ratio"))
    thresholds = ratios.groupBy("state").agg((F.avg(ratio) + F.stddev_samp(ratio)).alias("threshold"))
    totals = ["total_enrolments", "total_demographic_updates", "total_biometric_updates", "total_updates"]
    # One row per canonical state is always small enough to broadcast.
    sums = ratios.join(F.broadcast(thresholds), "state").groupBy("state").agg(
        *[F.sum(c).alias(c) for c in totals], F.count_if(eligible).alias("eligible_districts"),
        F.first("threshold").alias("threshold"), F.count_if(ratio > F.col("threshold")).alias("hotspots"))
    per_enrolment = lambda c: safe_ratio(F.col(c), F.col("total_enrolments"))
    demographic, biometric = per_enrolment("total_demographic_updates"), per_enrolment("total_biometric_updates")
    return sums.select(
        "state", state_geo_name(F.col("state")).alias("state_geo"), *totals,
        demographic.alias("demographic_update_ratio"), biometric.alias("biometric_update_ratio"),
        per_enrolment("total_updates").alias("total_update_ratio"),
        F.when(biometric > demographic, F.lit("Biometric-led")).otherwise(F.lit("Demographic-led")).alias("update_mix"),
        "eligible_districts", "threshold", "hotspots")
