"""Service totals against the official directories: districts, pincodes and residents."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolscope.functions.cleaning import canonical_state, decimal_code, district_key
from enrolscope.functions.constants import AREA_RURAL, AREA_URBAN
from enrolscope.operators.coverage import AGES

TOTALS = ["total_enrolments", "total_demographic_updates", "total_biometric_updates"]
RESIDENTS = ["population_0_5", "population_5_17", "population_18_greater"]


def _accented_letters() -> tuple[str, str]:
    """Lower-case Latin letters with accents, and the same letters without."""
    letters = [chr(i) for i in (*range(0xE0, 0x250), *range(0x1E00, 0x1F00))]
    plain = {c: unicodedata.normalize("NFD", c)[0] for c in letters if c.islower()}
    changed = {c: p for c, p in plain.items() if c != p}
    return "".join(changed), "".join(changed.values())


def folded_name(name: Column) -> Column:
    """A place name reduced to what its common spellings share.

    Keeps the text before the first comma, in lower case, without accents and signs, and
    writes long vowels short: ``aa`` as ``a``, ``ee`` as ``i``, ``oo`` as ``u``.
    """
    text = F.replace(F.lower(F.substring_index(name, ",", 1)), F.lit("&"), F.lit("and"))
    letters = F.regexp_replace(F.translate(text, *_accented_letters()), r"[^\p{L}\p{Nd}]", "")
    short_a = F.regexp_replace(letters, "a+", "a")
    return F.replace(F.replace(short_a, F.lit("ee"), F.lit("i")), F.lit("oo"), F.lit("u"))


def official_names(urban: DataFrame, rural: DataFrame) -> DataFrame:
    """Every name that the directories give a district, as ``state, district_code, district_name``."""
    listed = [d.select("stateNameEnglish", "districtCode", "districtNameEnglish").distinct() for d in (urban, rural)]
    return listed[0].unionByName(listed[1]).select(
        canonical_state(F.col("stateNameEnglish")).alias("state"), F.col("districtCode").alias("district_code"),
        F.col("districtNameEnglish").alias("district_name")).where(F.col("state").isNotNull())


def sole_owners(names: DataFrame) -> DataFrame:
    """``state, folded, district_code`` for folded names that belong to one district of their state only."""
    codes = names.groupBy("state", "folded").agg(
        F.min("district_code").alias("district_code"), F.max("district_code").alias("last_code"))
    return codes.where(F.col("district_code") == F.col("last_code")).drop("last_code")


def reconciled_district_totals(metrics: DataFrame, urban: DataFrame, rural: DataFrame) -> DataFrame:
    """Service totals per official district, merging spellings that cleaning keeps apart.

    A spelling belongs to the one official district of its state with an equal folded
    name.  What fits none, or several, is summed per state under a null district, so the
    totals stay whole.
    """
    names = official_names(urban, rural)
    single = sole_owners(names.withColumn("folded", folded_name(F.col("district_name"))).where(F.col("folded") != ""))
    spellings = metrics.select("state", folded_name(F.col("district_clean")).alias("folded"), F.lit(1).alias("spelling"), *TOTALS)
    matched = spellings.join(single, ["state", "folded"], "left").drop("folded")
    both = matched.unionByName(names, allowMissingColumns=True)
    whole = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return both.groupBy("state", "district_code").agg(
        F.min("district_name").alias("district_name"), whole("spelling").alias("spellings"), *[whole(c).alias(c) for c in TOTALS])


def district_penetration(shares: DataFrame, population: DataFrame) -> DataFrame:
    """Enrolments per 100 residents by district and age band.

    Districts found only among the residents or only among the enrolments stay.  Exact
    copies of a population line count once.
    """
    residents = population.distinct().select(
        canonical_state(F.col("State")).alias("state"), district_key(F.col("District")).alias("district_clean"), *RESIDENTS)
    residents = residents.where(F.col("state").isNotNull() & F.col("district_clean").isNotNull()).groupBy(
        "state", "district_clean").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in RESIDENTS])
    residents = residents.withColumn("population", sum((F.col(c) for c in RESIDENTS[1:]), F.col(RESIDENTS[0])))
    enrolled = [*AGES, "total_enrolments"]
    joined = residents.join(shares.select("state", "district_clean", *enrolled), ["state", "district_clean"], "full")
    joined = joined.na.fill(0, enrolled)
    ratios = [F.try_divide(F.col(e) * 100, F.col(r)).alias(r.replace("population", "penetration"))
              for e, r in zip(enrolled, [*RESIDENTS, "population"])]
    return joined.select("state", "district_clean", *RESIDENTS, "population", *enrolled, *ratios)


def enrolments_by_pincode(kept_lines: DataFrame) -> DataFrame:
    """Enrolment lines, sums and last date per pincode; lines without one share a null."""
    return kept_lines.groupBy(decimal_code(F.col("pincode")).alias("pincode")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("age_0_5").alias("age_0_5"),
        sum((F.coalesce(F.sum(c), F.lit(0)) for c in AGES[1:]), F.coalesce(F.sum(AGES[0]), F.lit(0))).alias("total_enrolments"),
        F.max("date").alias("last_date"))


def pincode_service_coverage(urban: DataFrame, rural: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Places, enrolments and days without service for every pincode of the directories.

    ``enrolments`` comes from ``enrolments_by_pincode``.  Places and enrolments are reduced
    to one row per pincode before they meet, so long village lists multiply nothing.
    """
    none = F.lit(None).cast("bigint")
    places = urban.select(decimal_code(F.col("pincode")).alias("pincode"), F.lit(True).alias("urban"),
                          F.col("localBodyCode").alias("body"), none.alias("village")).unionByName(
        rural.select(decimal_code(F.col("pincode")).alias("pincode"), F.lit(False).alias("urban"),
                     none.alias("body"), F.col("villageCode").alias("village")))
    covered = places.where(F.col("pincode").isNotNull()).distinct().groupBy("pincode").agg(
        F.when(F.max("urban"), AREA_URBAN).otherwise(AREA_RURAL).alias("area_type"),
        F.count("body").alias("local_bodies"), F.count("village").alias("villages"))
    latest = enrolments.agg(F.max("last_date")).scalar()
    joined = covered.join(enrolments, "pincode", "left").na.fill(0, ["lines", "age_0_5", "total_enrolments"])
    return joined.select("pincode", "area_type", "local_bodies", "villages", "lines", "age_0_5", "total_enrolments",
                         "last_date", F.date_diff(latest, F.col("last_date")).alias("silent_days"))
