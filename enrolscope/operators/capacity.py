"""Service demand per enrolment centre, for the districts of one state or of all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolscope.functions.cleaning import canonical_state, decimal_value, district_key, location_label, safe_ratio
from enrolscope.operators.coverage import ranked
from enrolscope.operators.demand import mean_plus_sd
from enrolscope.operators.joins import bounded_broadcast
from enrolscope.operators.prepare import prepare_centre_zones

DEFAULT_CAPACITY_STATE = "Tamil Nadu"
# Centre lists are published per state, a few dozen lines each.
MAX_ZONE_ROWS = 100_000


def centre_load(ratios: DataFrame, zones: DataFrame, state: str = DEFAULT_CAPACITY_STATE) -> DataFrame:
    """District demand of ``state`` per published centre.

    Districts match zone keys exactly; a repeated zone name repeats the district and
    an unmatched district gets 0 centres and load 0.
    """
    districts = ratios.where(F.col("state") == state)
    matched = districts.join(bounded_broadcast(zones, MAX_ZONE_ROWS), "district_clean", "left")
    demand = F.col("total_enrolments") + F.col("total_demographic_updates") + F.col("total_biometric_updates")
    return matched.select(
        "state", "district_clean", "total_enrolments", "total_demographic_updates", "total_biometric_updates",
        F.coalesce(F.col("centre_count"), F.lit(0.0)).alias("centre_count"),
        demand.alias("total_demand"),
    ).withColumn("service_load_per_centre", safe_ratio(F.col("total_demand"), F.col("centre_count")))


def capacity_pressure(load: DataFrame, min_centres: float = 0) -> DataFrame:
    """Mean plus one sample standard deviation of centre load, and the districts above it."""
    threshold = mean_plus_sd(load, "service_load_per_centre")
    above = (F.col("centre_count") >= min_centres) & (F.col("service_load_per_centre") > threshold)
    return load.agg(F.count_if(above).alias("districts_above")).select(
        threshold.alias("threshold"), "districts_above")


def top_centre_load(load: DataFrame, min_centres: float = 0, n: int = 12) -> DataFrame:
    """Districts with the highest demand per centre among those with enough centres."""
    view = load.where(F.col("centre_count") >= min_centres)
    top = ranked(view, n, F.col("service_load_per_centre").desc(), F.col("district_clean"), F.col("centre_count"))
    return top.select("rank", "district_clean", location_label(F.col("district_clean")).alias("district_label"),
                      "centre_count", "total_demand", "service_load_per_centre")


def zones_by_state(zones: DataFrame, state_zones: DataFrame) -> DataFrame:
    """All published centre counts as ``state, district_clean, centre_count``.

    ``zones`` is the list of the default state; ``state_zones`` names its states.
    """
    own = prepare_centre_zones(zones).select(F.lit(DEFAULT_CAPACITY_STATE).alias("state"), "*")
    others = state_zones.select(
        canonical_state(F.col("State")).alias("state"), district_key(F.col("District")).alias("district_clean"),
        decimal_value(F.col("Count"), default=0.0).alias("centre_count"))
    return own.unionByName(others).where(F.col("state").isNotNull())


def missing_centres(demand: Column, centres: Column, threshold: Column) -> Column:
    """The fewest further centres that bring the load per centre down to ``threshold``.

    The quotient gives the number up to rounding; the exact condition picks it from the
    neighbours.  Null without a threshold, or if it is 0.
    """
    near = F.greatest(F.lit(0), F.ceil(demand / threshold - centres)).cast("bigint")
    enough = lambda k: (k >= 0) & (centres + k > 0) & (F.try_divide(demand, centres + k) <= threshold)
    return F.when(threshold != 0, F.get(F.filter(F.array(near - 1, near, near + 1), enough), F.lit(0)))


def national_capacity_plan(ratios: DataFrame, zones: DataFrame) -> DataFrame:
    """Centre load, threshold and lacking centres in every state with a published list.

    ``zones`` comes from ``zones_by_state``.  Each state's threshold is the mean plus one
    standard deviation of its own loads.
    """
    listed = F.broadcast(zones.select("state").distinct())  # at most one row per state
    districts = ratios.join(listed, "state", "left_semi").join(
        bounded_broadcast(zones, MAX_ZONE_ROWS), ["state", "district_clean"], "left")
    total = F.col("total_enrolments") + F.col("total_demographic_updates") + F.col("total_biometric_updates")
    load = districts.select("state", "district_clean", F.coalesce("centre_count", F.lit(0.0)).alias("centre_count"),
                            total.alias("total_demand")).withColumn(
        "service_load_per_centre", safe_ratio(F.col("total_demand"), F.col("centre_count")))
    thresholds = load.groupBy("state").agg(
        (F.avg("service_load_per_centre") + F.stddev_samp("service_load_per_centre")).alias("threshold"))
    threshold = F.col("threshold")
    return load.join(F.broadcast(thresholds), "state").select(
        "state", "district_clean", "centre_count", "total_demand", "service_load_per_centre", "threshold",
        F.coalesce(F.col("service_load_per_centre") > threshold, F.lit(False)).alias("above_threshold"),
        missing_centres(F.col("total_demand"), F.col("centre_count"), threshold).alias("missing_centres"))
