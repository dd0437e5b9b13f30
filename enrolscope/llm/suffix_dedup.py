"""Removal of long repeated byte strings with suffix arrays.

A byte is removed if a string of ``length`` bytes that covers it also starts earlier in the
corpus.  Each such string has a marker, the least hash among its short n-grams.  Equal
strings have equal markers wherever they are, so shuffling the neighbourhoods of repeated
markers brings all occurrences of a string into one task, and text that repeats nothing
is never shuffled.

A task joins its pieces to one string and builds its suffix array in two stages.  Suffixes
smaller than their successor are sorted directly.  All others follow from scanning the
buckets of first bytes in ascending order: when a suffix gets its place, the one starting
a byte earlier is next in its own bucket.  Adjacent suffixes with a common prefix of
``length`` bytes are repeats.

A passage in very many documents gives its markers more pieces than one task can hold.
These are dealt over several tasks.  Each finds the repeats among its own pieces and hands
on the hash of every different string with its first start there; a string that comes from
several tasks is then repeated everywhere but at the first of these starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolscope.llm.texthash import random_odd, scrambled, slices, text_bytes
from enrolscope.operators.joins import bounded_broadcast
from enrolscope.session import TableSpool


@dataclass(frozen=True)
class RepeatRules:
    """``gram`` bytes make an n-gram for markers; about ``task_pieces`` pieces share a suffix array.

    A marker with more than half as many pieces has suffix arrays of its own.
    """

    length: int = 100
    gram: int = 32
    task_pieces: int = 30_000


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every run of ``width`` values, from those of fixed blocks."""
    blocks = np.pad(values, (0, -len(values) % width), mode="edge").reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return best(behind[:count], ahead[width - 1: width - 1 + count])


def find_markers(data: np.ndarray, offsets: np.ndarray, rules: RepeatRules):
    """Runs of starts with one marker: ``text, first start, last start, marker, occurrences``.

    Starts are offsets in their text.  ``occurrences`` is at least 2 if the marker's n-gram
    occurs more than once in these texts.
    """
    width = rules.length - rules.gram + 1
    if len(data) < rules.length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    codes = np.random.default_rng(29).integers(0, 2**63, 256, dtype=np.uint64)[data]
    grams, size = codes, 1
    for factor in random_odd(31, rules.gram.bit_length() - 1):  # n-grams of 2, 4, 8, ... bytes
        grams = grams[:-size] * factor + grams[size:]
        size *= 2
    grams = scrambled(grams)
    least = _sliding(np.minimum, grams, width)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = np.flatnonzero(offsets[1:][text] - np.arange(len(least)) >= rules.length)
    if not len(inside):
        return find_markers(data[:0], offsets, rules)
    # An n-gram is a marker if it is the least of some string that it lies in.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    markers, times = np.unique(grams[_sliding(np.maximum, padded, width) == grams], return_counts=True)
    own, of = least[inside], text[inside]
    new = np.concatenate([[True], (own[1:] != own[:-1]) | (of[1:] != of[:-1])])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(own)) - 1
    begins = offsets[of[first]]
    return (of[first], inside[first] - begins, inside[last] - begins, own[first], times[np.searchsorted(markers, own[first])])


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions of ``data`` in the order of their suffixes' first ``depth`` bytes.

    ``wanted`` must hold, for each position whose suffix is larger than the next one, the
    next position too.
    """
    smaller = rises(data)
    padded = np.append(data, np.zeros(depth, np.uint8))
    direct = np.flatnonzero(wanted & smaller)
    windows = np.lib.stride_tricks.sliding_window_view(padded, depth)
    # The trailing byte keeps zero bytes at the end of a key from being ignored.
    keys = np.full((len(direct), depth + 1), 1, np.uint8)
    for k in range(0, len(direct), 100_000):
        keys[k: k + 100_000, :depth] = windows[direct[k: k + 100_000]]
    direct = direct[np.argsort(keys.view(f"S{depth + 1}").ravel(), kind="stable")]
    del keys
    bounds = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if wanted[-1] and not smaller[-1]:
        waiting[data[-1]].append(np.array([len(data) - 1]))
    order = []
    for byte in range(256):
        induced = waiting[byte]
        latest = np.concatenate(induced) if induced else np.zeros(0, np.int64)
        bucket = [latest]
        while len(latest):
            latest = latest[latest > 0] - 1
            latest = latest[wanted[latest] & (data[latest] == byte)]
            bucket.append(latest)
        placed = np.concatenate([*bucket, direct[bounds[byte]: bounds[byte + 1]]])
        order.append(placed)
        before = placed[placed > 0] - 1
        before = before[wanted[before] & (data[before] > byte)]
        first = data[before]
        sorted_ = np.argsort(first, kind="stable")
        before, first = before[sorted_], first[sorted_]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else []:
            waiting[data[part[0]]].append(part)
    return np.concatenate(order)


def rises(data: np.ndarray) -> np.ndarray:
    """Whether the suffix at each position is smaller than the next one; the last is not."""
    change = np.append(np.diff(data.astype(np.int16)), -1)
    places = np.where(change != 0, np.arange(len(data)), len(data))
    return change[np.minimum.accumulate(places[::-1])[::-1]] > 0


def repeated_starts(data: np.ndarray, owned: np.ndarray, length: int) -> np.ndarray:
    """Which of the owned starts begin a string of ``length`` bytes that an earlier owned start begins too."""
    wanted = owned.copy()
    smaller = rises(data)
    # A larger suffix is placed by its successors, up to the next smaller one.
    ends = np.minimum.accumulate(np.where(smaller, np.arange(len(data)), len(data) - 1)[::-1])[::-1]
    last = np.flatnonzero(owned & ~np.append(owned[1:], False))
    depth = np.zeros(len(data) + 1, np.int64)
    np.add.at(depth, last, 1)
    np.add.at(depth, ends[last] + 1, -1)
    wanted |= np.cumsum(depth[:-1]) > 0
    order = suffix_order(data, wanted, length)
    order = order[owned[order]]
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    new = np.ones(len(order), bool)
    for k in range(1, len(order), 100_000):
        part = slice(k, min(k + 100_000, len(order)))
        new[part] = (windows[order[part]] != windows[order[part.start - 1: part.stop - 1]]).any(1)
    groups = np.flatnonzero(new)
    repeated = np.zeros(len(data), bool)
    repeated[order] = order > np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    return repeated


def _mark(rules: RepeatRules):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            ids = batch.column(0).to_numpy()
            for start, stop in slices(offsets, 2_000_000):
                part = offsets[start: stop + 1]
                text, first, last, marker, times = find_markers(data[part[0]: part[-1]], part - part[0], rules)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marker.view(np.int64)), pa.array(ids[start:stop][text]), pa.array(first), pa.array(last),
                     pa.array(times.astype(np.int64))], ["marker", "doc_id", "first", "last", "times"])

    return mark


def _cut(rules: RepeatRules):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each piece: its marker, place, part and bytes."""
        for batch in batches:
            for r in range(len(batch)):
                doc, text, runs = (c[r].as_py() for c in batch.columns)
                text = text.encode()
                pieces = [text[x["first"]: x["last"] + rules.length] for x in runs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["marker"] for x in runs], pa.int64()), pa.array([doc] * len(runs), pa.int64()),
                     pa.array([x["first"] for x in runs], pa.int64()), pa.array([x["part"] for x in runs], pa.int64()),
                     pa.array(pieces, pa.binary())], ["marker", "doc_id", "first", "part", "piece"])

    return cut


def _spans(rules: RepeatRules):
    def spans(cell: pa.Table) -> pa.Table:
        """Repeated ranges; for a part of a marker also each different string's first place, with its hash."""
        is_part = cell["part"][0].as_py() >= 0
        cell = cell.sort_by([("doc_id", "ascending"), ("first", "ascending")])
        docs, first = cell["doc_id"].to_numpy(), cell["first"].to_numpy()
        # Rows that repeat a document bring the same piece twice.
        once = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (first[1:] != first[:-1])))
        docs, first = docs[once], first[once]
        pieces = cell["piece"].take(pa.array(once)).to_pylist()
        sizes = np.array([len(p) for p in pieces])
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(pieces), np.uint8)
        own = np.zeros(len(data) + 1, np.int8)
        own[starts] += 1
        own[starts + sizes - rules.length + 1] -= 1
        owned = np.cumsum(own[:-1]) > 0
        repeated = repeated_starts(data, owned, rules.length)
        edges = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
        begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        firsts = np.flatnonzero(owned & ~repeated) if is_part else begins[:0]
        whole = data.tobytes()
        hashes = [hashlib.blake2b(whole[k: k + rules.length], digest_size=16).digest() for k in firsts.tolist()]
        begins, ends = np.append(begins, firsts), np.append(ends, firsts + 1)
        piece = np.searchsorted(starts, begins, "right") - 1
        shift = first[piece] - starts[piece]
        return pa.table({"doc_id": docs[piece], "begin": begins + shift, "end": ends - 1 + rules.length + shift,
                         "string": pa.array([None] * (len(begins) - len(firsts)) + hashes, pa.binary())})

    return spans


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and cut them out."""
    for batch in batches:
        for r in range(len(batch)):
            doc, text, found = (c[r].as_py() for c in batch.columns)
            text, merged = text.encode(), []
            for span in sorted((x["begin"], x["end"]) for x in found):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1] = (merged[-1][0], max(merged[-1][1], span[1]))
                else:
                    merged.append(span)
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc], pa.int64()), pa.array([len(text)], pa.int64()), pa.array([kept], pa.binary()),
                 pa.array([[{"begin": a, "end": b} for a, b in merged]], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "n_bytes", "kept", "spans"])


def deal_runs(runs: DataFrame, rules: RepeatRules) -> DataFrame:
    """The runs of repeated markers with ``part``: which part of a marker's pieces each is in, -1 if there is one only."""
    # A run over periodic text is longer than others and counts as several.
    load = F.sum(1 + F.floor((F.col("last") - F.col("first")) / rules.length))
    repeated = runs.groupBy("marker").agg(F.sum("times").alias("n"), F.ceil(2 * load / rules.task_pieces).alias("parts"))
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("doc_id", "first"), "parts")).otherwise(-1)
    return runs.join(repeated.where("n > 1").select("marker", "parts"), "marker").select(
        "marker", "doc_id", "first", "last", part.alias("part"))


def remove_repeats(docs: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """``doc_id, n_bytes, kept, spans`` for every row of ``docs`` (``doc_id, text``).

    Documents count in order of ``doc_id``.  ``kept`` are the remaining UTF-8 bytes, which
    may end inside a character; ``spans`` the removed ranges, in bytes, in order and apart.

    * Rows without a ``doc_id`` have no place in that order: they stay whole and cause no removal.
    * Null texts are empty.  Texts shorter than the rules' length keep everything.
    * Rows that repeat a ``doc_id`` are one document and give equal results.
    * Whole copies of an earlier text are found by its hash and need no suffix array.
    """
    spool = TableSpool(docs.sparkSession, "repeats")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.where("doc_id is not null")
    span_type = "array<struct<begin: long, end: long>>"
    keys = spool.save(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                   F.sha2("text", 256).alias("key")).where(F.col("n_bytes") >= rules.length), "keys")
    # Written first: then no task gets all copies of one text, whichever join Spark plans.
    firsts = spool.save(keys.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"), "firsts")
    copies = spool.save(keys.join(bounded_broadcast(firsts), "key").where("doc_id <> first_id").select("doc_id").distinct(), "copies")
    is_copy = bounded_broadcast(copies)
    originals = texts.join(is_copy, "doc_id", "left_anti")

    runs = spool.save(originals.where(F.octet_length("text") >= rules.length).mapInArrow(
        _mark(rules), "marker long, doc_id long, first long, last long, times long"), "markers")
    wanted = spool.save(deal_runs(runs, rules).groupBy("doc_id").agg(
        F.collect_list(F.struct("marker", "first", "last", "part")).alias("runs")), "wanted")
    tasks = -(-(wanted.agg(F.sum(F.size("runs"))).first()[0] or 0) // rules.task_pieces) or 1
    pieces = originals.join(bounded_broadcast(wanted.select("doc_id")), "doc_id", "left_semi").join(wanted, "doc_id").mapInArrow(
        _cut(rules), "marker long, doc_id long, first long, part long, piece binary")
    task = F.when(F.col("part") < 0, F.pmod("marker", F.lit(tasks))).otherwise(F.col("marker"))
    found = spool.save(pieces.groupBy(task.alias("task"), "part").applyInArrow(
        _spans(rules), "doc_id long, begin long, end long, string binary"), "found")
    # A string comes at most once from each part of its marker, so no group here is large.
    place = F.row_number().over(Window.partitionBy("string").orderBy("doc_id", "begin"))
    later = found.where("string is not null").withColumn("place", place).where("place > 1")
    spans = found.where("string is null").select("doc_id", "begin", "end").unionByName(later.select("doc_id", "begin", "end"))
    spans = spool.save(spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("found")), "spans")

    touched = bounded_broadcast(spans.select("doc_id"))
    cut = originals.join(touched, "doc_id", "left_semi").join(spans, "doc_id").mapInArrow(
        _remove, f"doc_id long, n_bytes long, kept binary, spans {span_type}")
    size = F.octet_length("text").cast("long")
    whole = originals.join(touched, "doc_id", "left_anti").unionByName(rows.where("doc_id is null")).select(
        "doc_id", size.alias("n_bytes"), F.col("text").cast("binary").alias("kept"), F.array().cast(span_type).alias("spans"))
    gone = texts.join(is_copy, "doc_id", "left_semi").select(
        "doc_id", size.alias("n_bytes"), F.lit(b"").alias("kept"),
        F.array(F.struct(F.lit(0).cast("long").alias("begin"), size.alias("end"))).alias("spans"))
    return cut.unionByName(whole).unionByName(gone)
