"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Anchors that point the same way form a cluster.  For each cluster, a task sorts its
candidates once by the highest score that their angle to the cluster's centre allows.
Every anchor of the cluster walks this one list from the top, and stops as soon as no later
candidate can reach the scores that it still looks for.  The clusters are broadcast, as many
at a time as a task may hold, so candidates are never shuffled.

A first walk finds the positives, a second the negatives just below each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolscope.llm.common import broadcast_in_turns
from enrolscope.llm.vectors import inner_products, quantised, usable_vector
from enrolscope.session import TableSpool

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


@dataclass(frozen=True)
class MiningRules:
    """How many positives and negatives to find, and how near a negative must come.

    A negative scores at least ``percent`` of its positive, and at most as much.  ``scale``
    quantises a component x to floor(scale * x).  The other numbers bound memory:
    ``pivots`` directions for the clusters, anchors per cluster, bytes of clusters that a
    task holds, and candidates that it sorts at once.
    """

    positives: int = 5
    negatives: int = 5
    percent: int = 80
    scale: float = 256.0
    pivots: int = 64
    cluster_anchors: int = 256
    task_bytes: int = 32_000_000
    block_rows: int = 32_768


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.sqrt((vectors**2).sum(1))
    return vectors / np.maximum(size, 1e-300)[:, None], size


def _assign(pivots: list[list[float]], scale: float):
    """Adds to each anchor the length of its vector and the pivot that it is nearest to."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nearest = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for rows, vectors in quantised(batch, 2, scale):
                length[rows] = vectors.shape[1]
                known = np.array([p for p in pivots if len(p) == vectors.shape[1]])
                if len(known):
                    nearest[rows] = (_directions(vectors)[0] @ _directions(known)[0].T).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length), pa.array(nearest)],
                                             [*batch.schema.names, "length", "pivot"])

    return assign


def _pack(rules: MiningRules):
    """Rows of sorted anchors with equal length and pivot as clusters of bounded size."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot = batch.column(batch.schema.get_field_index("pivot")).to_numpy()
            for rows, vectors in quantised(batch, 2, rules.scale):
                cuts = np.flatnonzero(np.diff(pivot[rows])) + 1
                for run in np.split(np.arange(len(rows)), cuts):
                    for k in range(0, len(run), rules.cluster_anchors):
                        own = run[k: k + rules.cluster_anchors]
                        part = batch.take(pa.array(rows[own]))
                        tops, lows = part.column(3).to_pylist(), part.column(4).to_pylist()
                        width = max(map(len, tops))
                        pad = lambda lists, fill: np.array([x + [fill] * (width - len(x)) for x in lists], np.int64)
                        values = [part.column(0).to_numpy(), part.column(1).to_numpy(), vectors[own], pad(tops, _LEAST), pad(lows, _MOST)]
                        yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in values],
                                                         ["ids", "labels", "vectors", "tops", "lows"])

    return pack


class _Cluster:
    """Anchors that search together, and the best candidates that each has found so far.

    Each anchor has windows of scores, from ``lows`` to ``tops``, and keeps the ``k`` best
    candidates within each.
    """

    def __init__(self, packed: dict, k: int):
        self.ids, self.labels = (np.frombuffer(packed[c], np.int64) for c in ("ids", "labels"))
        self.vectors = np.frombuffer(packed["vectors"], np.float64).reshape(len(self.ids), -1)
        self.tops, self.need = (np.frombuffer(packed[c], np.int64).reshape(len(self.ids), -1).copy() for c in ("tops", "lows"))
        self.k, self.found = k, np.zeros((3, 0), np.int64)
        directions, self.size = _directions(self.vectors)
        self.centre = _directions(directions.mean(0)[None])[0][0]
        self.radius = np.arccos(np.clip(directions @ self.centre, -1, 1)).max()

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool) -> None:
        """Search the candidates for rows of the anchors' own label, or of other labels."""
        directions, size = _directions(vectors)
        angle = np.arccos(np.clip(directions @ self.centre, -1, 1))
        # The highest score for an anchor of length 1, with room for rounding.
        bound = size * (np.cos(np.maximum(angle - self.radius, 0)) + 1e-6)
        order = np.argsort(-bound)
        start, step = 0, 256
        while start < len(order):
            reach = self.size * bound[order[start]]
            walking = np.flatnonzero(reach + 1 >= self.need.min(1))
            if not len(walking):
                return
            part = order[start: start + step]
            scores = inner_products(vectors[part], self.vectors[walking])
            fits = (labels[part][:, None] == self.labels[walking]) == same_label
            fits &= ids[part][:, None] != self.ids[walking]
            for window in range(self.tops.shape[1]):
                hits = np.nonzero(fits & (scores <= self.tops[walking, window]) & (scores >= self.need[walking, window]))
                self._keep(walking[hits[1]] * self.tops.shape[1] + window, ids[part[hits[0]]], scores[hits])
            start, step = start + step, min(2 * step, 4096)

    def _keep(self, window: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(window):
            return
        found = np.concatenate([self.found, np.stack([window, ids, scores])], 1)
        found = found[:, np.lexsort((found[1], ~found[2], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, rank < self.k]
        last = found[:, rank == self.k - 1]
        self.need.flat[last[0]] = np.maximum(self.need.flat[last[0]], last[2])

    def results(self) -> pa.RecordBatch:
        window, ids, scores = self.found
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[window // self.tops.shape[1]], self.tops.flat[window], ids, scores)],
                                          ["anchor_id", "top", "vec_id", "score"])


def _search(shared, k: int, same_label: bool, rules: MiningRules):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters = [_Cluster(row, k) for row in shared.value.to_pylist()]

        def walk(block: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(block).combine_chunks().to_batches()[0]
            ids, labels = (rows.column(i).to_numpy() for i in range(2))
            for own, vectors in quantised(rows, 2, rules.scale):
                for cluster in clusters:
                    if cluster.vectors.shape[1] == vectors.shape[1]:
                        cluster.walk(ids[own], labels[own], vectors, same_label)

        block: list[pa.RecordBatch] = []
        for batch in batches:
            if len(batch):
                block.append(batch)
            if sum(map(len, block)) >= rules.block_rows:
                walk(block)
                block = []
        if block:
            walk(block)
        for cluster in clusters:
            yield cluster.results()

    return search


def _best(candidates: DataFrame, anchors: DataFrame, k: int, same_label: bool, rules: MiningRules, spool: TableSpool) -> DataFrame:
    """``anchor_id, top, vec_id, score, rank``: the k best candidates in every window of every anchor."""
    sample = anchors.orderBy(F.xxhash64("vec_id")).limit(rules.pivots).select("embedding").collect()
    assign = _assign([r.embedding for r in sample], rules.scale)
    order = ["length", "pivot", "vec_id"]
    placed = anchors.mapInArrow(assign, "vec_id long, label long, embedding array<double>, tops array<long>, lows array<long>, "
                                        "length long, pivot long").repartitionByRange(*order).sortWithinPartitions(*order)
    clusters = spool.save(placed.mapInArrow(_pack(rules), "ids binary, labels binary, vectors binary, tops binary, lows binary"), "clusters")
    results = "anchor_id long, top long, vec_id long, score long"
    found = candidates.sparkSession.createDataFrame([], results)
    for shared in broadcast_in_turns(clusters, rules.task_bytes):
        found = found.unionByName(spool.save(candidates.mapInArrow(_search(shared, k, same_label, rules), results), "found"))
    best = Window.partitionBy("anchor_id", "top").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, rules: MiningRules = MiningRules()) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``vectors``.

    ``vectors`` has ``vec_id, label, embedding``; scores are inner products with the anchor.
    The positives of an anchor are the highest scoring other rows of its label.  For each,
    the highest scoring rows of other labels follow whose score is at most the positive's
    and at least ``percent`` of it.  Ties go to the smaller ``vec_id``.

    * Rows with a null id or label, or with a vector that is null, empty or holds null or
      non-finite components, take no part.  Only vectors of equal length are compared.
    * A positive with a score below zero has no negatives.
    * Rows that repeat a ``vec_id`` are candidates of their own; an anchor's own id is none for it.
    * A score beyond 64 bits is an error.
    """
    spool = TableSpool(vectors.sparkSession, "hard-negatives")
    anchor = F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"), anchor)
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable_vector(F.col("embedding")))
    candidates = rows.drop("anchor")
    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    anchors = spool.save(anchors, "anchors")

    window = lambda limit: F.array(F.lit(int(limit)))
    positives = _best(candidates, anchors.select("*", window(_MOST).alias("tops"), window(_LEAST).alias("lows")), rules.positives, True, rules, spool)
    positives = spool.save(positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    percent = F.lit(rules.percent).cast("decimal(10,0)") * F.col("top").cast("decimal(20,0)")
    least = F.ceil(percent / 100).cast("long")
    tops = positives.where("positive_score >= 0").select(F.col("anchor_id").alias("vec_id"), F.col("positive_score").alias("top")).distinct()
    windows = tops.groupBy("vec_id").agg(F.collect_list("top").alias("tops"), F.collect_list(least).alias("lows"))
    negatives = _best(candidates, anchors.join(windows, "vec_id").select(*anchors.columns, "tops", "lows"), rules.negatives, False, rules, spool)
    return positives.join(negatives.withColumnRenamed("top", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
