"""Reviews of what was delivered: extract files, revisions and district spellings.

None of them needs the area of a line, so they read cleaned raw lines without the
pincode dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolscope.functions.cleaning import canonical_state, decimal_code, district_key, measure_total, month_bucket
from enrolscope.operators.prepare import cleaning_flags
from enrolscope.sources.extracts import FACTS

_REVISION_FILE = r"_rev[0-9]+\.csv$"
_DROP_MONTH = r"^[^_]*_([0-9]{6})_"


def _line_digest(columns: list[str]) -> list:
    """Two 64-bit hashes of a whole line; nulls are marked, as hashing skips them."""
    marked = [x for c in columns for x in (F.isnull(c), F.col(c))]
    return [F.xxhash64(F.lit(seed), *marked).alias(f"line_{seed}") for seed in (1, 2)]


def _audit_one(raw: DataFrame, fact: str) -> DataFrame:
    measures = FACTS[fact].measures
    flagged = cleaning_flags(raw).withColumn("pincode_read", decimal_code(F.col("pincode")))
    lines = flagged.select(
        "source_file", "received_at",
        *_line_digest(["raw_date", "raw_state", "district", "pincode", *measures]),
        (~F.col("kept")).cast("int").alias("dropped"), (~F.col("dated")).cast("int").alias("undated"),
        F.isnull("pincode_read").cast("int").alias("bad_pincode"),
        *[F.isnotnull(m).alias(f"has_{i}") for i, m in enumerate(measures)])
    flags = ["dropped", "undated", "bad_pincode"]
    filled = [f"has_{i}" for i in range(len(measures))]
    # Equal lines share their flags, so each file's repeats shrink to one row first.
    different = lines.groupBy("source_file", "line_1", "line_2").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(c).alias(c) for c in (*flags, *filled)])
    arrival = raw.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    first_seen = F.min("received_at").over(Window.partitionBy("line_1", "line_2"))
    dated = different.join(arrival, "source_file").withColumn("first_seen", first_seen)
    count = lambda flag: F.sum(F.col("n") * F.col(flag))
    missing = reduce(lambda a, b: a + b, [F.when(F.max(c), 0).otherwise(1) for c in filled])
    return dated.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"), F.sum("n").alias("lines"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_lines"),
        F.sum(F.when(F.col("first_seen") < F.col("received_at"), F.col("n")).otherwise(0)).alias("redelivered_lines"),
        count("dropped").alias("dropped_lines"), count("undated").alias("undated_lines"),
        count("bad_pincode").alias("bad_pincodes"), missing.cast("bigint").alias("empty_measures"),
    ).select(F.lit(fact).alias("fact"), "*")


def audit_extract_files(raws: dict[str, DataFrame]) -> DataFrame:
    """One row per fact and delivered file with counts of what is wrong in it.

    Counts repeated lines, lines that an earlier file of the fact already delivered, lines
    that cleaning drops, unreadable dates and pincodes, and measures that are null
    throughout.  Lines are compared whole and exactly, by a 128-bit digest.
    """
    return reduce(DataFrame.unionByName, [_audit_one(raw, fact) for fact, raw in raws.items()])


def revision_impact(raws: dict[str, DataFrame]) -> DataFrame:
    """How much late lines and revision files changed each month after its first drop.

    A line counts as a revision if its file's name says so, as late if its file is named
    for a later month than its own, and else as part of the first drop.
    """
    parts = []
    for fact, raw in raws.items():
        kept = cleaning_flags(raw).where(F.col("kept") & F.col("dated"))
        parts.append(kept.select(F.lit(fact).alias("fact"), month_bucket(F.col("date")).alias("month"), "source_file",
                                 measure_total(*[F.col(m) for m in FACTS[fact].measures]).alias("total")))
    drop = F.regexp_extract("source_file", _DROP_MONTH, 1)
    kind = F.when(F.col("source_file").rlike(_REVISION_FILE), "revision").when(
        drop > F.replace("month", F.lit("-"), F.lit("")), "late").otherwise("first")
    lines = reduce(DataFrame.unionByName, parts).withColumn("kind", kind)
    kinds = ("first", "late", "revision")
    sums = lines.groupBy("fact", "month").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_lines") for k in kinds],
        *[F.sum(F.when(F.col("kind") == k, F.col("total")).otherwise(0)).alias(f"{k}_total") for k in kinds])
    changed = F.col("late_total") + F.col("revision_total")
    return sums.withColumn("final_total", F.col("first_total") + changed).withColumn(
        "change_share", F.try_divide(changed, F.col("first_total")))


def district_name_variants(raws: dict[str, DataFrame]) -> DataFrame:
    """The raw spellings behind each district key with their line counts.

    Lines are counted by raw text first, so the cleaning rules run once per spelling.
    """
    texts = [raw.select(F.col("state").alias("raw_state"), F.col("district").alias("raw_district")) for raw in raws.values()]
    counted = reduce(DataFrame.unionByName, texts).groupBy("raw_state", "raw_district").agg(F.count(F.lit(1)).alias("n"))
    keyed = counted.select(canonical_state(F.col("raw_state")).alias("state"),
                           district_key(F.col("raw_district")).alias("district_clean"), "raw_district", "n")
    kept = keyed.where(F.col("state").isNotNull() & F.col("district_clean").isNotNull())
    spellings = kept.groupBy("state", "district_clean", "raw_district").agg(F.sum("n").alias("lines"))
    return spellings.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy("state", "district_clean")))
