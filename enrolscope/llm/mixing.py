"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents.  A document's virtual finish time is the
number of words its source has sent up to and including it, divided by the source's
target.  Taking documents in order of finish time until the total budget is spent fills
all sources evenly: every source ends within about one document of its target.

Running sums are taken in two steps, so that a source holding a third of all rows is not
one task: first the sums of small slices of the shuffled order, then the rows inside each
slice.  Only SQL functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolscope.llm.common import WORD_PATTERN, free_name, whole_text
from enrolscope.session import TableSpool


@dataclass(frozen=True)
class MixPlan:
    """How much of each source to take.

    ``weights`` are given to the sources in order of their names (null last), repeating.
    The targets share ``budget_share`` times all words; none exceeds ``max_epochs`` times
    what its source has.  ``slice_rows`` is about how many documents one slice holds.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    budget_share: float = 1.5
    max_epochs: int = 2
    seed: int = 17
    slice_rows: int = 20_000


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.regexp_count(whole_text(text), F.lit(WORD_PATTERN)).cast("long")


def _queue(source: Column) -> Column:
    """A source's name as a key without null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """One row per source: ``queue, documents, source_size, target``.

    Targets are found by water filling.  With ``u`` words per unit of weight, a source
    gets ``min(weight * u, cap)``.  In order of ``cap / weight`` the full sources come
    first, so running sums over that order give ``u`` without a loop.
    """
    sources = sizes.groupBy("queue", "source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    weighted = sources.withColumn(
        "weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(plan.weights))).withColumn(
        "cap", F.col("source_size") * F.lit(float(plan.max_epochs))).withColumn("fill", F.col("cap") / F.col("weight"))
    by_fill = Window.orderBy("fill", "queue")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(every) * F.lit(plan.budget_share)
    left = budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(from_here))
    # The first source that stays below its cap sets the level for all after it.
    unit = F.first(F.when(F.col("level") < F.col("fill"), F.col("level")), ignorenulls=True).over(every)
    return levels.withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("weight") * unit, F.col("cap")))).select(
        "queue", "documents", "source_size", "target")


def running_sum(df: DataFrame, value: str, group: list[str], part: str, order: list[str], out: str) -> DataFrame:
    """``df`` with the running sum of ``value`` within ``group``, ordered by ``part`` and then ``order``.

    ``part`` cuts each group into slices small enough for one task; sums of whole slices
    come from an aggregate with one row per slice.
    """
    keys = [*group, part]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.join(offsets, keys).withColumn(out, F.col("_offset") + F.sum(value).over(inside)).drop("_offset")


def mix(sizes: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """How often the mix takes each document, from ``doc_id, source, size``.

    Returns ``doc_id, source, size, source_size, target, times``, one row per input row.

    * Documents without words are never taken (``times`` is 0).
    * Rows that share ``doc_id`` and source are one document to the mix and are taken
      equally often.
    * The shuffled order is a hash of the seed, ``doc_id`` and the epoch, so reruns and
      other partitionings agree.
    * Without rows the result is empty.
    """
    spool = TableSpool(sizes.sparkSession, "mix")
    sizes = spool.save(sizes.select("doc_id", "source", "size", _queue(F.col("source")).alias("queue")), "sizes")
    targets = spool.save(source_targets(sizes, plan), "targets")
    documents = sizes.where("size > 0").groupBy("doc_id", "queue").agg(F.sum("size").alias("words")).join(targets, "queue")
    places = 1 << 40
    slices = F.ceil(F.col("documents") / plan.slice_rows)
    queued = documents.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(plan.max_epochs - 1)))).withColumn(
        "place", F.pmod(F.xxhash64(F.lit(plan.seed), "doc_id", "epoch"), F.lit(places))).withColumn(
        "slice", F.col("epoch") * slices + F.floor(F.col("place") * slices / places))
    sent = running_sum(queued, "words", ["queue"], "slice", ["place", "doc_id"], "sent")
    # The middle of a document's service is its place in the global order, so a source
    # ends as often above its target as below.
    finish = (F.col("sent") - F.col("words") / 2) / F.col("target")
    total = targets.agg(F.sum("documents").alias("n"), F.sum("target").alias("budget")).first()
    steps = -(-(total["n"] or 0) // plan.slice_rows) * plan.max_epochs + 1
    timed = sent.withColumn("finish", finish).where("finish <= 1").select(
        "doc_id", "queue", "epoch", "words", "finish", F.floor(F.col("finish") * steps).alias("step"))
    mixed = running_sum(spool.save(timed, "finish"), "words", [], "step", ["finish", "queue", "doc_id", "epoch"], "mixed")
    taken = mixed.where(F.col("mixed") <= F.lit(total["budget"] or 0.0)).groupBy(
        F.col("doc_id").alias("_id"), F.col("queue").alias("_queue")).agg(F.count("*").alias("times"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("queue") == F.col("_queue"))
    return sizes.join(targets, "queue").join(taken, same, "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("times", F.lit(0))).otherwise(0).alias("times"))


def mix_documents(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its own columns."""
    sizes = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    mix_id, queue, times, copy = (free_name(docs, n) for n in ("_mix_id", "_mix_queue", "_mix_times", "_mix_copy"))
    taken = mix(sizes, plan).where("times > 0").groupBy(
        F.col("doc_id").alias(mix_id), _queue(F.col("source")).alias(queue)).agg(F.max("times").alias(times))
    same = docs["doc_id"].eqNullSafe(F.col(mix_id)) & (_queue(docs["source"]) == F.col(queue))
    return docs.where(docs["text"].rlike(WORD_PATTERN)).join(taken, same).withColumn(
        copy, F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).select(*docs.columns)
