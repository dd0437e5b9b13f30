"""Near-duplicate join: pairs of texts whose word n-gram sets have a high Jaccard similarity.

1. Each text gets a MinHash signature, cut into bands.  The numbers of bands and rows
   follow from the similarity and the recall asked for.
2. Texts with the same words are one text with copies.  The others are shuffled on the
   hashes of their bands.  Texts that share a band form candidate groups.
3. Inside each group all pairs are verified on their full n-gram sets.  Large groups are
   cut into blocks, and each task compares two blocks, so no task holds a whole group
   and no pair ever becomes a row: a task returns each text's number of links and the
   class it belongs to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolscope.llm.common import free_name
from enrolscope.llm.texthash import ngram_hashes, random_odd, scrambled, slices, text_bytes, word_hashes
from enrolscope.operators.components import connected_components
from enrolscope.operators.joins import bounded_broadcast
from enrolscope.session import TableSpool


@dataclass(frozen=True)
class JoinRules:
    """What counts as similar, and how surely similar pairs are found.

    ``max_hashes`` limits the length of the signature.  ``block_words`` is about how many
    words a task compares with as many others.
    """

    n: int = 5
    similarity: float = 0.8
    recall: float = 0.995
    max_hashes: int = 128
    block_words: int = 200_000

    def bands_and_rows(self) -> tuple[int, int]:
        """The most selective banding that reaches the recall at the least similarity."""
        fits = (1, 1)
        for rows in range(1, self.max_hashes + 1):
            hit = self.similarity ** rows
            bands = 1 if hit >= 1 else math.ceil(math.log(1 - self.recall) / math.log(1 - hit))
            if bands * rows <= self.max_hashes:
                fits = (bands, rows)
        return fits


def _signatures(rules: JoinRules):
    bands, rows = rules.bands_and_rows()
    factors = random_odd(11, bands * rows)
    mixers = random_odd(13, rows)
    order = np.uint64(0x2545F4914F6CDD1D)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for start, stop in slices(offsets, 2_000_000):
                part = offsets[start: stop + 1]
                words, bounds = word_hashes(data[part[0]: part[-1]], part - part[0])
                grams, at = ngram_hashes(words, bounds, rules.n)
                some = np.diff(at) > 0
                band_hashes = np.zeros((int(some.sum()), bands), np.uint64)
                keys = np.zeros((2, len(some)), np.uint64)
                if len(grams):
                    for k in range(bands * rows):
                        least = np.minimum.reduceat(grams * factors[k], at[:-1][some])
                        band_hashes[:, k // rows] += scrambled(least) * mixers[k % rows]
                    band_hashes = scrambled(band_hashes + np.arange(1, bands + 1, dtype=np.uint64) * order)
                    place = np.arange(len(words), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
                    for k, salt in enumerate(random_odd(17, 2)):
                        keys[k, some] = np.add.reduceat(scrambled(words ^ (place * salt)), bounds[:-1][some])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)),
                    pa.array(band_hashes.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)), lists],
                    ["doc_id", "n_words", "key1", "key2", "bands"])

    return sign


def _verify(rules: JoinRules):
    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks().sort_by([("text_id", "ascending"), ("text", "ascending")])
        ids = cell["text_id"].to_numpy()
        first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        cell = cell.take(pa.array(first))
        texts = cell["text"].combine_chunks()
        data, offsets = text_bytes(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
        grams, at = ngram_hashes(*word_hashes(data, offsets), rules.n)
        sets = [np.unique(grams[a:b]) for a, b in zip(at[:-1], at[1:])]
        size = np.array([len(s) for s in sets])
        order = np.argsort(size, kind="stable")
        size, sets = size[order], [sets[i] for i in order]
        ids, copies, side = (cell[c].to_numpy()[order] for c in ("text_id", "copies", "block"))
        starts = np.concatenate([[0], np.cumsum(size)])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        one_block = cell["low"][0].as_py() == cell["high"][0].as_py()
        seen = np.zeros(flat.max() + 1, np.int32)
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        for i in range(len(ids)):
            # Sets of less than similar size cannot be similar; sizes are ascending.
            stop = int(np.searchsorted(size, size[i] / rules.similarity + 1e-9, "right"))
            if stop <= i + 1:
                continue
            own = flat[starts[i]: starts[i + 1]]
            seen[own] = 1
            common = np.add.reduceat(seen[flat[starts[i + 1]: starts[stop]]], starts[i + 1: stop] - starts[i + 1])
            seen[own] = 0
            near = common >= rules.similarity * (size[i] + size[i + 1: stop] - common) - 1e-9
            if not one_block:
                near &= side[i + 1: stop] != side[i]
            found = np.flatnonzero(near) + i + 1
            if len(found):
                links[i] += copies[found].sum()
                links[found] += copies[i]
                merged = np.unique(np.append(root[found], root[i]))
                if len(merged) > 1:
                    root[np.isin(root, merged)] = merged[0]
        return pa.table({"text_id": ids, "links": links, "root": root})

    return compare


def ngram_classes(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """Each document's near-duplicate class and number of links: ``doc_id, class_id, n_links``.

    Two documents are linked if the sets of their word n-grams have at least the rules'
    Jaccard similarity.  A class is a group connected by links, named by its least
    ``doc_id``; ``n_links`` counts the other documents that a document is linked to.
    Words are compared as they stand.

    * Texts shorter than n words have one n-gram, all their words.
    * Null texts and texts without words are linked to nothing.
    * Rows that repeat a ``doc_id`` count as further copies and share a class; rows with
      a null ``doc_id`` are returned with a null class and no links.
    """
    spool = TableSpool(docs.sparkSession, "ngram-join")
    schema = "doc_id long, n_words long, key1 long, key2 long, bands array<long>"
    texts_in = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = spool.save(texts_in.mapInArrow(_signatures(rules), schema), "signed")
    texts = spool.save(signed.where("n_words > 0 and doc_id is not null").groupBy("key1", "key2").agg(
        F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.first("n_words").alias("n_words"),
        F.first("bands").alias("bands")), "texts")

    banded = texts.select("text_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("text_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    edges = banded.join(shared, "band").select("a", F.col("text_id").alias("b"))
    grouped = connected_components(edges, spool)
    members = grouped.unionByName(grouped.select(F.col("root").alias("node"), "root").distinct())

    parts = members.join(texts, F.col("node") == F.col("text_id")).groupBy("root", "text_id").agg(
        F.sum("copies").alias("copies"), F.max("n_words").alias("n_words"))
    parts = spool.save(parts, "members")
    blocks = parts.groupBy("root").agg(F.ceil(F.sum("n_words") / rules.block_words).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = parts.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks")).withColumn(
        "other", other).select("text_id", "copies", "block", F.col("root").alias("candidates"),
                               F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    candidates = bounded_broadcast(parts.select(F.col("text_id").alias("doc_id")))
    compared = cells.join(texts_in.join(candidates, "doc_id", "left_semi"), F.col("doc_id") == F.col("text_id")).drop("doc_id").groupBy(
        "candidates", "low", "high").applyInArrow(_verify(rules), "text_id long, links long, root long")
    compared = spool.save(compared, "compared")
    classes = connected_components(compared.select(F.col("text_id").alias("a"), F.col("root").alias("b")), spool)
    links = compared.groupBy("text_id").agg(F.sum("links").alias("links"))

    named = texts.select("key1", "key2", "text_id", "copies").join(links, "text_id", "left").join(
        classes.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "key1", "key2", F.coalesce("root", "text_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    worded = F.col("n_words") > 0
    linked = signed.where(worded & F.col("doc_id").isNotNull()).join(named, ["key1", "key2"]).select(
        "doc_id", "class_id", "n_links")
    alone = signed.where(~worded | F.col("doc_id").isNull()).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return linked.unionByName(alone)


def drop_near_duplicates(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the least ``doc_id``.

    Rows that repeat a ``doc_id`` stay or go together.
    """
    name = free_name(docs, "_gone")
    gone = ngram_classes(docs, rules).where("class_id <> doc_id").select(F.col("doc_id").alias(name)).distinct()
    gone = bounded_broadcast(TableSpool(docs.sparkSession, "near-duplicates").save(gone))
    return docs.join(gone, docs["doc_id"] == F.col(name), "left_anti")
