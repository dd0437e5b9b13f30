"""Extract lines without those that a later file delivers again."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolscope.functions.cleaning import measure_total, month_bucket
from enrolscope.operators.prepare import cleaning_flags
from enrolscope.sources.extracts import FACTS, TEXT_FIELDS

_GROUP = ["fact", "month", "state", "district_clean"]

#: A district is busy if it has in one month both more lines and a larger share of its fact's
#: lines than this.  Fewer than 100 can be busy, however much is delivered.
BUSY_LINES, BUSY_SHARE = 100_000, 0.01


def settled_lines(raw: DataFrame, fact: str, busy: Sequence[str] = ()) -> DataFrame:
    """The lines of an extract that count, in the extract's own columns.

    Of equal lines in several files, those of the file with the most of them count (of
    several such files, the one that came first).  Repeats within a file stay.  Lines
    that cleaning drops are left out.

    Lines are shuffled once, as they are, so all copies of a line meet in one task.  A line
    with too many copies for that must lie in one of the ``busy`` districts (see
    ``busy_districts``), whose equal lines are counted by file before they are shuffled.
    """
    line = [*TEXT_FIELDS, *FACTS[fact].measures]
    cleaned = cleaning_flags(raw).where("kept")
    is_busy = F.col("district_clean").isin(*busy)
    parts = [cleaned.where(~is_busy), cleaned.where(is_busy)] if busy else [cleaned]
    usual, *counted_first = [part.select(
        F.col("raw_date").alias("date"), F.col("raw_state").alias("state"), "district", "pincode", *FACTS[fact].measures,
        "source_file", "received_at") for part in parts]
    return reduce(DataFrame.unionByName, [_settle(part, line) for part in (usual.repartition(*line), *counted_first)])


def _settle(lines: DataFrame, line: list[str]) -> DataFrame:
    # The least struct is found by sorting.  That one sort also serves the second grouping,
    # and takes less memory than a hash table of all lines.
    by_file = lines.groupBy(*line, "source_file").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(F.isnull("received_at"), "received_at")).alias("came"))
    chosen = by_file.groupBy(*line).agg(
        F.min(F.struct((-F.col("copies")).alias("order"), "came.received_at", "source_file")).alias("file"))
    repeated = chosen.select("*", F.explode(F.sequence(F.lit(1), -F.col("file.order"))).alias("copy"))
    return repeated.select(*line, "file.source_file", "file.received_at")


def district_totals(raws: dict[str, DataFrame]) -> DataFrame:
    """Monthly lines and totals of each fact's districts."""
    parts = []
    for fact, raw in raws.items():
        total = measure_total(*[F.col(m) for m in FACTS[fact].measures])
        lines = cleaning_flags(raw).where("kept").select(
            F.lit(fact).alias("fact"), month_bucket(F.col("date")).alias("month"), "state", "district_clean", total.alias("total"))
        parts.append(lines.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total")))
    return reduce(DataFrame.unionByName, parts)


def busy_districts(totals: DataFrame, least: int = BUSY_LINES) -> dict[str, list[str]]:
    """By fact, the keys of districts that may hold a line with very many copies.

    ``totals`` is the result of ``district_totals``.
    """
    of_fact = totals.groupBy("fact").agg(F.sum("lines").alias("all_lines"))
    busy = totals.where(F.col("lines") > least).join(F.broadcast(of_fact), "fact").where(
        F.col("lines") > BUSY_SHARE * F.col("all_lines"))
    found: dict[str, list[str]] = {}
    for row in busy.select("fact", "district_clean").distinct().collect():
        found.setdefault(row.fact, []).append(row.district_clean)
    return found


def settled_district_totals(delivered: dict[str, DataFrame], settled: dict[str, DataFrame],
                            delivered_totals: DataFrame | None = None) -> DataFrame:
    """Monthly lines and totals per district, as delivered and as settled.

    ``settled`` holds the written results of ``settled_lines``.  ``delivered_totals`` are the
    ``district_totals`` of ``delivered``, if they are already there.
    """
    sides = {"delivered": district_totals(delivered) if delivered_totals is None else delivered_totals,
             "settled": district_totals(settled)}
    both = reduce(DataFrame.unionByName, [totals.withColumn("side", F.lit(side)) for side, totals in sides.items()])
    return both.groupBy(*_GROUP).agg(*[F.sum(F.when(F.col("side") == side, F.col(c)).otherwise(0)).alias(f"{side}_{c}")
                                       for c in ("lines", "total") for side in sides])
