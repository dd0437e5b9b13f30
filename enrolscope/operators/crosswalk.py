"""Place names linked to official districts, and the analyses that need such links.

Extracts, centre lists and population tables spell districts in their own ways.  The
crosswalk gives each spelling its official district once, so that tables can be joined by
district code and no figures are lost to spelling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolscope.functions.cleaning import canonical_state, decimal_code, district_key, measure_total, safe_ratio
from enrolscope.operators.directory import RESIDENTS, TOTALS, folded_name, sole_owners
from enrolscope.operators.prepare import cleaning_flags
from enrolscope.sources.extracts import FACTS

PLACE = ["state", "district_clean"]
DISTRICT = ["state", "district_code"]


def _shortened(name: Column) -> Column:
    """``name`` itself and every text that it becomes when one character is left out.

    Two names that differ by one inserted, deleted or replaced character share one of these.
    """
    without = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    return F.array_distinct(F.concat(F.array(name), F.transform(F.sequence(F.lit(1), F.length(name)), without)))


def _near_owners(folded: DataFrame, official: DataFrame) -> DataFrame:
    """The official district that alone has a name one character away from each of ``folded``."""
    # A name much longer than every official one has no neighbour, only many shortened forms.
    longest = official.agg(F.max(F.length("folded"))).scalar()
    spelt = folded.where(F.length("folded") <= longest + 1).select(
        "state", "folded", F.explode(_shortened(F.col("folded"))).alias("part"))
    known = official.select("state", "district_code", F.col("folded").alias("known"),
                            F.explode(_shortened(F.col("folded"))).alias("part"))
    pairs = spelt.join(known, ["state", "part"]).where(F.levenshtein("folded", "known") == 1)
    return sole_owners(pairs)


def match_districts(places: DataFrame, names: DataFrame) -> DataFrame:
    """``places`` (distinct ``state, district_clean``) with ``match, district_code, district_name``.

    ``names`` comes from ``official_names``.  A place is ``equal`` to the one district of
    its state that has the same folded name.  If none has, it is ``near`` the one district
    with a name one character away.  Where several fit, or none, ``match`` is ``none``.
    """
    official = names.select(*DISTRICT, folded_name(F.col("district_name")).alias("folded")).where(F.col("folded") != "").distinct()
    folded = places.withColumn("folded", folded_name(F.col("district_clean")))
    asked = folded.select("state", "folded").where(F.col("folded") != "").distinct()
    equal = sole_owners(official).withColumn("match", F.lit("equal"))
    near = _near_owners(asked.join(official, ["state", "folded"], "left_anti"), official).withColumn("match", F.lit("near"))
    titles = names.groupBy(*DISTRICT).agg(F.min("district_name").alias("district_name"))
    found = folded.join(equal.unionByName(near), ["state", "folded"], "left").join(titles, DISTRICT, "left")
    return found.select(*[c for c in places.columns], F.coalesce("match", F.lit("none")).alias("match"),
                        "district_code", "district_name")


def district_crosswalk(service: DataFrame, centres: DataFrame, population: DataFrame, names: DataFrame) -> DataFrame:
    """The official district of every place name, and the kinds of tables that use the name.

    ``service`` and ``centres`` hold ``state, district_clean``; ``population`` is the raw table.
    """
    residents = population.select(canonical_state(F.col("State")).alias("state"), district_key(F.col("District")).alias("district_clean"))
    uses = {"in_facts": service, "in_centre_lists": centres, "in_population": residents}
    seen = [df.select(*PLACE, *[F.lit(flag == use).alias(flag) for flag in uses]).distinct() for use, df in uses.items()]
    places = reduce(DataFrame.unionByName, seen).where(F.col("state").isNotNull() & F.col("district_clean").isNotNull())
    return match_districts(places.groupBy(*PLACE).agg(*[F.max(flag).alias(flag) for flag in uses]), names)


def district_scorecard(crosswalk: DataFrame, metrics: DataFrame, centres: DataFrame, population: DataFrame,
                       names: DataFrame) -> DataFrame:
    """Residents, services and centres of every official district, over all its spellings.

    ``metrics`` comes from ``district_service_metrics``, ``centres`` from ``zones_by_state``.
    Exact copies of a population line count once, and of several centre counts the
    greatest holds.  A district without population lines has no penetration.
    """
    links = crosswalk.where(F.col("district_code").isNotNull()).select(*PLACE, "district_code")
    services = metrics.join(links, PLACE).groupBy(*DISTRICT).agg(*[F.sum(c).alias(c) for c in ("age_0_5", *TOTALS)])
    lines = population.distinct().select(
        canonical_state(F.col("State")).alias("state"), district_key(F.col("District")).alias("district_clean"),
        measure_total(*[F.col(c) for c in RESIDENTS]).alias("residents"))
    residents = lines.join(links, PLACE).groupBy(*DISTRICT).agg(F.sum("residents").alias("population"))
    counts = centres.join(links, PLACE).groupBy(*DISTRICT).agg(F.max("centre_count").alias("centre_count"))
    districts = names.groupBy(*DISTRICT).agg(F.min("district_name").alias("district_name"))
    whole = reduce(lambda a, b: a.join(b, DISTRICT, "left"), [services, residents, counts], districts)
    enrolled, demographic, biometric = (F.col(c) for c in TOTALS)
    demand = enrolled + demographic + biometric
    return whole.na.fill(0, ["age_0_5", *TOTALS, "centre_count"]).select(
        *DISTRICT, "district_name", "population", "age_0_5", *TOTALS,
        safe_ratio(F.col("age_0_5"), enrolled).alias("share_0_5"),
        safe_ratio(demographic + biometric, enrolled).alias("total_update_ratio"),
        F.try_divide(enrolled * 100, F.col("population")).alias("penetration"), "centre_count",
        demand.alias("total_demand"), safe_ratio(demand, F.col("centre_count")).alias("service_load_per_centre"))


def plan_new_centres(scorecard: DataFrame, budget: int = 500) -> DataFrame:
    """How many of ``budget`` new centres each district gets if the most crowded always comes first.

    Only districts with published centres take part.  A district's ``k``-th new centre is
    due at the load that it has with ``k - 1``, so the centres given are the ``budget``
    highest of these loads over all districts.  Whenever a centre is given, the highest load is at
    least the mean over all centres, old and new.  Loads below that mean are
    never reached, and only about as many rows as there are centres are compared.
    ``scorecard`` is read several times and should be a written table.
    """
    taking = scorecard.where(F.col("centre_count") > 0).select(*DISTRICT, "district_name", "total_demand", "centre_count")
    demand, centres = F.col("total_demand"), F.col("centre_count")
    mean_load = taking.agg(F.try_divide(F.sum("total_demand"), F.sum("centre_count") + budget)).scalar()
    # One more than the quotient says makes up for its rounding.
    reachable = F.least(F.lit(budget), F.coalesce(F.floor(F.try_divide(demand, mean_load) - centres) + 2, F.lit(budget)))
    due = taking.where(reachable > 0).select(*DISTRICT, demand, centres, F.explode(F.sequence(F.lit(0).cast("long"), reachable - 1)).alias("given"))
    given = due.orderBy((demand / (centres + F.col("given"))).desc(), *DISTRICT, "given").limit(budget)
    counts = given.groupBy(*DISTRICT).agg(F.count(F.lit(1)).alias("new_centres"))
    return taking.join(counts, DISTRICT, "left").na.fill(0, ["new_centres"]).select(
        *DISTRICT, "district_name", "total_demand", "centre_count", "new_centres",
        (demand / centres).alias("load_before"), (demand / (centres + F.col("new_centres"))).alias("load_after"))


def lines_by_pincode(raws: dict[str, DataFrame]) -> DataFrame:
    """Cleaned lines of all facts with a pincode, counted by ``fact, state, district_clean, pincode``."""
    parts = []
    for fact, raw in raws.items():
        kept = cleaning_flags(raw).where("kept")
        parts.append(kept.select(F.lit(fact).alias("fact"), *PLACE, decimal_code(F.col("pincode")).alias("pincode"),
                                 measure_total(*[F.col(m) for m in FACTS[fact].measures]).alias("total")))
    lines = reduce(DataFrame.unionByName, parts).where(F.col("pincode").isNotNull())
    return lines.groupBy("fact", *PLACE, "pincode").agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total"))


def misplaced_pincodes(counted: DataFrame, urban: DataFrame, rural: DataFrame, names: DataFrame) -> DataFrame:
    """Service lines whose pincode the directories list only in other districts than the line's own.

    ``counted`` is the written result of ``lines_by_pincode``.  Of several places that a
    pincode is listed in, the smallest is given.
    """
    links = match_districts(counted.select(*PLACE).distinct(), names).where(F.col("district_code").isNotNull())
    services = counted.join(links.select(*PLACE, "district_code"), PLACE).groupBy("fact", *DISTRICT, "pincode").agg(
        F.sum("lines").alias("lines"), F.sum("total").alias("total"))
    listed = reduce(DataFrame.unionByName, [d.select(
        decimal_code(F.col("pincode")).alias("pincode"), canonical_state(F.col("stateNameEnglish")).alias("state"),
        F.col("districtCode").alias("district_code")) for d in (urban, rural)])
    # Most pincodes lie in one or two districts, so one row can hold all places of a pincode.
    places = listed.where(F.col("pincode").isNotNull() & F.col("state").isNotNull()).groupBy("pincode").agg(
        F.collect_set(F.struct(*DISTRICT)).alias("places"))
    elsewhere = services.join(places, "pincode").where(~F.array_contains("places", F.struct(*DISTRICT)))
    least = F.array_min("places")
    return elsewhere.select("fact", *DISTRICT, "pincode", "lines", "total", least["state"].alias("pincode_state"),
                            least["district_code"].alias("pincode_district_code"))


def demand_surges(rollup: DataFrame, names: DataFrame, min_months: int = 6, deviations: float = 3.0) -> DataFrame:
    """Months in which a district's total lies far above all its earlier months.

    The threshold is the mean of the earlier totals plus ``deviations`` sample standard
    deviations, from ``min_months`` earlier months on.  Months without lines are left out.
    """
    links = match_districts(rollup.select(*PLACE).distinct(), names).where(F.col("district_code").isNotNull())
    bands = measure_total(F.col("band_0_5"), F.col("band_5_17"), F.col("band_adult"))
    totals = rollup.where(F.col("month").isNotNull()).join(links.select(*PLACE, "district_code"), PLACE).groupBy(
        "fact", "month", *DISTRICT).agg(F.sum(bands).alias("total"))
    earlier = Window.partitionBy("fact", *DISTRICT).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    usual = F.avg("total").over(earlier)
    judged = totals.select("*", F.count("total").over(earlier).alias("earlier_months"), usual.alias("usual"),
                           (usual + deviations * F.stddev_samp("total").over(earlier)).alias("threshold"))
    return judged.where((F.col("earlier_months") >= min_months) & (F.col("total") > F.col("threshold")))
