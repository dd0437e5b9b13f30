"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers.  The index keeps each attribute of a block of rows as
bitmaps, one per binary digit.  For a query, the digits of attribute times weight are
added up for all rows at once with AND, XOR and OR.  The sums are again bitmaps; going
through them from the most significant one down narrows the rows to the best k.  Ties at
the boundary are resolved by the smaller id, and the scores of the chosen rows are then
computed exactly.

The index stays where it is: queries are broadcast, as many at a time as a task may hold,
and each task returns the best k rows of its own blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolscope.llm.common import broadcast_in_turns
from enrolscope.llm.vectors import inner_products, quantised, usable_vector
from enrolscope.session import TableSpool


@dataclass(frozen=True)
class SearchRules:
    """``scale`` quantises a component x to floor(scale * x); the others bound what a task holds."""

    k: int = 5
    scale: float = 256.0
    block_rows: int = 16_384
    task_bytes: int = 32_000_000
    queries_at_once: int = 32


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers held as doubles, as 64-bit integers, or as Python's where they need more room."""
    if not vectors.size or np.abs(vectors).max() < 2**62:
        return vectors.astype(np.int64)
    return np.array([[int(x) for x in row] for row in vectors], object)


@dataclass
class Slices:
    """Bitmaps of a block of rows: ``digits[a]`` of them for attribute ``a``, the lowest digit first.

    They hold each value's distance from the attribute's ``least`` one.
    """

    ids: np.ndarray
    least: np.ndarray
    digits: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Slices:
        values, words = whole_numbers(vectors), -(-len(ids) // 64)
        distance = values - values.min(0)
        digits = np.array([int(d).bit_length() for d in distance.max(0)], np.int64)
        bits = np.zeros((int(digits.sum()), words * 64), np.uint8)
        row = 0
        for column, n in zip(distance.T, digits):
            for digit in range(n):
                bits[row, : len(ids)] = (column >> digit) & 1
                row += 1
        return cls(ids, vectors.min(0), digits, np.packbits(bits, axis=1, bitorder="little").view(np.uint64))

    def pack(self) -> pa.RecordBatch:
        parts = {"ids": self.ids, "least": self.least, "digits": self.digits, "bits": self.bits}
        return pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in parts.values()], list(parts))

    @classmethod
    def unpack(cls, row: dict) -> Slices:
        ids, digits = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["digits"], np.int64)
        return cls(ids, np.frombuffer(row["least"]), digits, np.frombuffer(row["bits"], np.uint64).reshape(-1, -(-len(ids) // 64)))

    def attributes(self) -> list[np.ndarray]:
        return np.split(self.bits, np.cumsum(self.digits)[:-1])

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """The quantised vectors of some rows, put together from their digits."""
        number = np.int64 if self.digits.max() < 62 and np.abs(self.least).max() < 2**61 else object
        values = np.array([[int(x)] * len(rows) for x in self.least], number).reshape(len(self.least), len(rows))
        bits = self.bits[:, rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)
        attribute = np.repeat(np.arange(len(self.digits)), self.digits)
        digit = np.arange(len(bits)) - np.repeat(np.cumsum(self.digits) - self.digits, self.digits)
        np.add.at(values, attribute, bits.astype(np.int64).astype(number) << digit.astype(number)[:, None])
        return values.T.astype(np.float64)


def _index(rules: SearchRules):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of vectors of equal length; very large ones get blocks of their own."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for rows, vectors in quantised(batch, 1, rules.scale):
                large = np.abs(vectors).max(1) >= 2**31
                for part in (np.flatnonzero(~large), np.flatnonzero(large)):
                    for k in range(0, len(part), rules.block_rows):
                        own = part[k: k + rules.block_rows]
                        own = own[np.argsort(ids[rows[own]], kind="stable")]
                        yield Slices.of(ids[rows[own]], vectors[own]).pack()

    return index


def _pack_queries(rules: SearchRules):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for rows, vectors in quantised(batch, 1, rules.scale):
                for k in range(0, len(rows), rules.queries_at_once):
                    own = slice(k, k + rules.queries_at_once)
                    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (ids[rows[own]], vectors[own])],
                                                     ["ids", "vectors"])

    return pack


def add_slices(slices: list[np.ndarray], queries: np.ndarray, words: int) -> list[np.ndarray]:
    """Bitmaps, one row per query, of the digits of each row's score above a constant of the query."""
    waiting: list[list[np.ndarray]] = []

    def put(bitmap: np.ndarray, digit: int) -> None:
        # Three bitmaps of one digit make one of this digit and a carry.
        while True:
            while len(waiting) <= digit:
                waiting.append([])
            if len(waiting[digit]) < 2:
                waiting[digit].append(bitmap)
                return
            a, b = waiting[digit].pop(), waiting[digit].pop()
            either = a ^ b
            carry = (a & b) | (either & bitmap)
            waiting[digit].append(either ^ bitmap)
            bitmap, digit = carry, digit + 1

    everything = ~np.uint64(0)
    for attribute, digits in zip(queries.T, slices):
        # A negative weight times x is, but for a constant, its size times x's complement.
        flip = np.where(attribute < 0, everything, np.uint64(0))[:, None]
        size = np.abs(attribute)
        masks = [np.where(size >> w & 1, everything, np.uint64(0))[:, None] for w in range(int(size.max()).bit_length())]
        for digit, bitmap in enumerate(digits):
            signed = bitmap ^ flip
            for w, mask in enumerate(masks):
                put(signed & mask, digit + w)
    digit = 0
    while digit < len(waiting):
        if len(waiting[digit]) == 2:
            a, b = waiting[digit]
            waiting[digit] = [a ^ b]
            put(a & b, digit + 1)
        digit += 1
    return [w[0] if w else np.zeros((len(queries), words), np.uint64) for w in waiting]


def best_rows(scores: list[np.ndarray], rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of rows surely among each query's best k, and of the tied rows at the boundary."""
    sure, open_ = np.zeros_like(rows), rows.copy()
    for bitmap in reversed(scores):
        high = open_ & bitmap
        count = np.bitwise_count(sure | high).sum(1)[:, None]
        fits = count <= k
        sure = np.where(fits, sure | high, sure)
        open_ = np.where(fits, open_ & ~bitmap, high)
    return sure, open_


def _search_block(block: Slices, asked: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Query, row and score of the best ``k`` rows of one block for each query."""
    n = len(block.ids)
    every = np.packbits(np.arange(-(-n // 64) * 64) < n, bitorder="little").view(np.uint64)
    rows = np.repeat(every[None], len(asked), 0)
    first, last = np.searchsorted(block.ids, asked), np.searchsorted(block.ids, asked, "right")
    for q, (a, b) in enumerate(zip(first, last)):
        for own in range(a, b):
            rows[q, own >> 6] &= ~(np.uint64(1) << np.uint64(own & 63))
    sure, tied = best_rows(add_slices(block.attributes(), whole_numbers(queries), len(every)), rows, k)
    chosen = []
    for q in range(len(asked)):
        bits = lambda x: np.flatnonzero(np.unpackbits(x[q].view(np.uint8), bitorder="little"))
        best = bits(sure)
        chosen.append(np.append(best, bits(tied)[: k - len(best)]))
    rows, place = np.unique(np.concatenate(chosen), return_inverse=True)
    vectors = block.vectors(rows)
    scores = [inner_products(vectors[own], queries[q: q + 1])[:, 0] for q, own in enumerate(np.split(place, np.cumsum(list(map(len, chosen)))[:-1]))]
    return np.stack([np.repeat(asked, list(map(len, chosen))), block.ids[np.concatenate(chosen)], np.concatenate(scores)])


def _search(shared, rules: SearchRules):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [(np.frombuffer(q["ids"], np.int64), np.frombuffer(q["vectors"])) for q in shared.value.to_pylist()]
        best = [np.zeros((3, 0), np.int64)] * len(packed)
        for batch in batches:
            for row in batch.to_pylist():
                block = Slices.unpack(row)
                for i, (asked, queries) in enumerate(packed):
                    queries = queries.reshape(len(asked), -1)
                    if queries.shape[1] == len(block.digits):
                        found = np.concatenate([best[i], _search_block(block, asked, queries, rules.k)], 1)
                        found = found[:, np.lexsort((found[1], ~found[2], found[0]))]
                        best[i] = found[:, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < rules.k]
        for found in best:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    return search


def top_matches(vectors: DataFrame, queries: DataFrame, rules: SearchRules = SearchRules()) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each query.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id, rank, vec_id, score``,
    ranks from 1, ties to the smaller ``vec_id``; fewer rows where there are fewer
    candidates.

    * Rows with a query's own ``vec_id`` are no candidates for it.
    * Vectors that are null, empty, or hold null or non-finite components take no part.
    * Only vectors of the same length are compared.
    * Repeated rows are candidates of their own; a repeated query is answered once.
    * Components of any size count in full; a returned score beyond 64 bits is an error.
    """
    spool = TableSpool(vectors.sparkSession, "topk")

    def usable(df: DataFrame) -> DataFrame:
        typed = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        return typed.where(F.col("vec_id").isNotNull() & usable_vector(F.col("embedding")))

    index = spool.save(usable(vectors).mapInArrow(_index(rules), "ids binary, least binary, digits binary, bits binary"), "index")
    asked = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = spool.save(asked.mapInArrow(_pack_queries(rules), "ids binary, vectors binary"), "queries")
    results = "query_id long, vec_id long, score long"
    found = vectors.sparkSession.createDataFrame([], results)
    for shared in broadcast_in_turns(asked, rules.task_bytes):
        found = found.unionByName(spool.save(index.mapInArrow(_search(shared, rules), results), "found"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= rules.k).select(
        "query_id", "rank", "vec_id", "score")
