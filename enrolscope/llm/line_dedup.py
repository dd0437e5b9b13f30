"""Drops lines that already occur in an earlier document, by bitmaps of the lines to keep.

1. Every line long enough becomes a row with a 128-bit hash, its document and its position.
2. The rows are range-partitioned by hash, document and position and sorted within each
   partition, so a stream over them meets the first document of each line first.  As the
   ranges go down to positions, a line that very many documents share is spread over
   several partitions.
3. Only for the line that a partition begins with can the first document lie in an earlier
   partition.  The partitions exchange the first documents of the lines at their edges.
4. The positions of dropped lines make one compressed bitmap per document.  The texts are
   read again only to apply it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolscope.llm.common import free_name
from enrolscope.session import TableSpool

#: Shorter lines always stay, however often they occur.
MIN_CHARS = 10
_SPACE = b" \t\n\r\x0b\x0c"
_LINE = ["hash1", "hash2"]
#: What a stream over sorted lines finds: a line to drop, one of the line that the partition
#: began with, and the first document of a line at the partition's edge.
DROP, OPEN, EDGE = 0, 1, 2


def _hash_lines(min_chars: int):
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, version = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            for row, text in enumerate(batch.column(2).cast(pa.large_binary())):
                places, digests = [], []
                # On bytes, only A-Z are lower-cased.
                for place, line in enumerate((text.as_py() or b"").lower().split(b"\n")):
                    key = line.strip(_SPACE)
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        places.append(place)
                        digests.append(hashlib.blake2b(key, digest_size=16).digest())
                if places:
                    hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(np.full(len(places), ids[row])),
                         pa.array(np.full(len(places), version[row])), pa.array(places, pa.int64())],
                        [*_LINE, "doc_id", "version", "place"])

    return hash_lines


def find_later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream over lines sorted by hash and document; the last column says what each row returned is."""
    names = [*_LINE, "doc_id", "version", "place", "found"]
    line = first = None
    beginning = True

    def edge() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (*line, first, None, None, EDGE)], names)

    for batch in batches:
        if not len(batch):
            continue
        hash1, hash2, doc = (batch.column(i).to_numpy() for i in range(3))
        if line is None:
            line, first = (hash1[0], hash2[0]), doc[0]
        new = np.concatenate([[(hash1[0], hash2[0]) != line], (hash1[1:] != hash1[:-1]) | (hash2[1:] != hash2[:-1])])
        run = np.cumsum(new)
        firsts = np.append(first, doc[new])
        # Run 0 goes on from the batch before.
        still_open = (run == 0) & beginning
        chosen = np.flatnonzero(still_open | (doc != firsts[run]))
        yield pa.RecordBatch.from_arrays(
            [*[c.take(pa.array(chosen)) for c in batch.columns], pa.array(np.where(still_open[chosen], OPEN, DROP))], names)
        if beginning and new.any():
            yield edge()
            beginning = False
        line, first = (hash1[-1], hash2[-1]), firsts[-1]
    if line is not None:
        yield edge()


def _to_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for places in batch.column(2):
            places = places.values.to_numpy()
            keep = np.ones(8 * (places.max() // 8 + 1), bool)
            keep[places] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bitmaps, pa.binary())], ["doc_id", "version", "keep"])


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, version, keep`` for every document that loses lines.

    ``keep`` is a zlib-compressed bitmap with a bit for each line, 1 where it stays; lines
    after its end stay too.  ``version`` is the text's ``xxhash64``.
    """
    spool = TableSpool(docs.sparkSession, "line-dedup")
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    row = "hash1 long, hash2 long, doc_id long, version long, place long"
    # Written first, because finding the ranges reads all rows once more.
    lines = spool.save(texts.mapInArrow(_hash_lines(min_chars), row), "lines")
    order = [*_LINE, "doc_id", "place"]
    found = lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(find_later, f"{row}, found long")
    found = spool.save(found, "found")
    # At most two rows for each partition.
    edges = found.where(F.col("found") == EDGE).groupBy(*_LINE).agg(F.min("doc_id").alias("first"))
    opened = found.where(F.col("found") == OPEN).join(F.broadcast(edges), _LINE).where("doc_id > first")
    dropped = found.where(F.col("found") == DROP).select("doc_id", "version", "place").unionByName(
        opened.select("doc_id", "version", "place"))
    return dropped.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places")).mapInArrow(
        _to_bitmaps, "doc_id long, version long, keep binary")


def _apply(text: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the lines that the last column marks in the column numbered ``text``; add two counts."""
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for whole, keep in zip(batch.column(text), batch.column(batch.num_columns - 1)):
                whole, keep = whole.as_py(), keep.as_py()
                lines = (whole or "").split("\n")
                gone = set()
                if keep is not None:
                    gone = set(np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)) == 0).tolist())
                    whole = "\n".join(line for place, line in enumerate(lines) if place not in gone)
                texts.append(whole)
                n_lines.append(len(lines))
                n_dropped.append(len(gone))
            columns = [*batch.columns[:-1], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            columns[text] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [str(i) for i in range(len(columns))])

    return apply


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that a document with a smaller ``doc_id`` has too, and the columns ``n_lines, n_dropped``.

    Lines are compared without outer white space and with A-Z as a-z; those of fewer than
    ``min_chars`` code points stay.  ``n_lines`` counts the lines before dropping.

    * A line that only one document repeats stays wherever it stands.
    * A null text counts as one empty line and stays null.
    * Rows with a null ``doc_id`` stay whole and cause no drop.
    * Rows with the same ``doc_id`` are one document: no line is dropped because of another
      of them.
    * Where ``docs`` has columns named like the new ones, these get underscores appended.
    """
    version, keep = free_name(docs, "_version"), free_name(docs, "_keep")
    found = keep_bitmaps(docs, min_chars).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_of"), F.col("keep").alias(keep))
    keyed = docs.withColumn(version, F.xxhash64("text"))
    # Bitmaps are far smaller than texts: they are hashed, and the texts need no sort.
    joined = keyed.join(found.hint("shuffle_hash"), (keyed["doc_id"] == found["_id"]) & (keyed[version] == found["_of"]), "left")
    schema = docs.withColumns({free_name(docs, n): F.lit(0).cast("long") for n in ("n_lines", "n_dropped")}).schema
    return joined.select(*[keyed[c] for c in docs.columns], keep).mapInArrow(_apply(docs.columns.index("text")), schema)
