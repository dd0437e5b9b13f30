"""Byte-level BPE encoding and decoding with a rank queue.

A text is cut into pre-tokens by the vocabulary's split pattern.  Merging starts from
single bytes, kept as a linked list.  For every merge rank a bucket holds the list
positions where that merge is possible, and a two-level bitmap tells which buckets are
filled.  Finding the first set bit gives the next rank; its whole bucket is merged at
once, and entries whose pair has changed since are skipped.  Pre-tokens do not affect one
another, so all new pre-tokens of a batch share one queue.  The work grows with the
number of merges, also inside a single pre-token of millions of bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolscope.llm.texthash import slices, text_bytes

#: Cuts a text into pre-tokens: English contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Where a text may be cut without changing its pre-tokens: at a space that has no other
#: white space after it, which stays with what follows.
CUT_PATTERN = r" (?=\S)"

#: About how many bytes of pieces and their ids a task remembers before it starts anew, and
#: how many bytes a Python string and its place in a dictionary take besides its characters.
REMEMBERED_BYTES = 32_000_000
PIECE_BYTES = 180

#: Texts are encoded together up to so many bytes.
_SLICE = 1_000_000

NO_MERGE = np.int32(2**31 - 1)


class Vocabulary:
    """Tokens by rank, which is also their id, and the rank of every pair that merges.

    The ranks must come from BPE training and contain all single bytes.
    """

    def __init__(self, tokens: dict[bytes, int]):
        self.tokens = {i: t for t, i in tokens.items()}
        self.bytes = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        self.width = max(self.tokens) + 1
        pairs = {tokens[t[:k]] * self.width + tokens[t[k:]]: i for t, i in tokens.items()
                 for k in range(1, len(t)) if t[:k] in tokens and t[k:] in tokens}
        self.pairs = np.array(sorted(pairs) + [2**62], np.int64)
        self.ranks = np.array([pairs[p] for p in sorted(pairs)] + [NO_MERGE], np.int32)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a file of lines ``base64(token) rank``, from any store that Spark reads."""
        lines = (row.value.split() for row in spark.read.text(path).toLocalIterator())
        return cls({base64.b64decode(line[0]): int(line[1]) for line in lines if line})

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each pair of tokens, or ``NO_MERGE``; -1 is no token."""
        pair = left.astype(np.int64) * self.width + right
        place = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[place] == pair) & (left >= 0) & (right >= 0), self.ranks[place], NO_MERGE)


class RankQueue:
    """List positions in buckets by merge rank, under a two-level bitmap of filled buckets."""

    def __init__(self, ranks: np.ndarray):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}
        self.summary = 0
        self.push(np.arange(len(ranks)), ranks)

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        some = ranks != NO_MERGE
        positions, ranks = positions[some], ranks[some]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        edges = [0, *cuts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[edges[:-1]].tolist(), edges, edges[1:]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[a:b])
                continue
            self.buckets[rank] = [positions[a:b]]
            self.words[rank >> 6] = self.words.get(rank >> 6, 0) | 1 << (rank & 63)
            self.summary |= 1 << (rank >> 6)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest filled rank and its positions in ascending order."""
        high = (self.summary & -self.summary).bit_length() - 1
        word = self.words[high]
        rank = (high << 6) + (word & -word).bit_length() - 1
        self.words[high] = word & (word - 1)
        if not self.words[high]:
            self.summary &= self.summary - 1
        found = self.buckets.pop(rank)
        return rank, np.unique(np.concatenate(found)) if len(found) > 1 else found[0]


def merge_bytes(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of pre-tokens given as joined bytes, and how many each pre-token has.

    ``starts`` are the pre-tokens' ascending offsets in ``data``; none is empty.
    """
    n = len(data)
    token = np.append(vocabulary.bytes[data], np.int32(-1))
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[np.append(starts[1:], n) - 1] = n
    before[starts] = n
    rank = np.append(vocabulary.merge_ranks(token[:n], token[after[:n]]), NO_MERGE)
    queue = RankQueue(rank[:n])
    while queue.summary:
        merged, left = queue.pop()
        left = left[rank[left] == merged]
        if len(left) > 1:
            # In a run such as "aaaa" pairs overlap; every second one merges, from the left.
            chained = np.append(False, after[left[:-1]] == left[1:])
            run = np.arange(len(left))
            left = left[(run - np.maximum.accumulate(np.where(chained, 0, run))) % 2 == 0]
        if not len(left):
            continue
        right = after[left]
        token[left], token[right], rank[right] = merged, -1, NO_MERGE
        after[left] = after[right]
        before[after[left]] = left
        changed = np.concatenate([left, before[left]])
        changed = changed[changed < n]
        rank[changed] = vocabulary.merge_ranks(token[changed], token[after[changed]])
        queue.push(changed, rank[changed])
    kept = token[:n] >= 0
    return token[:n][kept], np.add.reduceat(kept, starts, dtype=np.int64)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every range, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Places(dict):
    """Numbers pieces in the order of their first lookup."""

    def __missing__(self, piece: str) -> int:
        self[piece] = place = len(self)
        return place


class Encoder:
    """Encodes texts, remembering the ids of the pieces it has seen.

    Pieces are what lies between two cuts, mostly words.  They are remembered without the
    space they start with; the first piece of a text has none and is marked by one.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.cut, self.split = re.compile(CUT_PATTERN).split, regex.compile(SPLIT_PATTERN).findall
        self.loose = re.compile(r" (?:\s|\Z)").search
        self.forget()

    def forget(self) -> None:
        self.places, self.remembered = Places(), 0
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces, all in one queue."""
        split = [self.split(p[1:] if p[:1] == " " else " " + p) for p in pieces]
        encoded = [t.encode() for tokens in split for t in tokens]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids, lengths = merge_bytes(self.vocabulary, np.frombuffer(b"".join(encoded), np.uint8), np.cumsum(sizes) - sizes)
        ends = np.append(0, np.cumsum(lengths))[np.cumsum([len(tokens) for tokens in split])]
        self.bounds = np.append(self.bounds, self.bounds[-1] + ends)
        self.ids = np.append(self.ids, ids)
        self.remembered += int(sizes.sum()) + 4 * len(ids) + PIECE_BYTES * len(pieces)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if self.remembered > REMEMBERED_BYTES:
            self.forget()
        pieces: list[str] = []
        ends = []
        for text in texts:
            cut = self.cut(text) if self.loose(text) else text.split(" ")
            cut[0] = " " + cut[0]
            pieces += cut
            ends.append(len(pieces))
        known = len(self.places)
        used = np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))
        if len(self.places) > known:
            self.learn(list(islice(self.places, known, None)))
        starts = self.bounds[used]
        lengths = self.bounds[used + 1] - starts
        ids = self.ids[ragged(starts, lengths)]
        return np.split(ids, np.append(0, np.cumsum(lengths))[ends][:-1])


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, decode: bool = False) -> DataFrame:
    """Token ids of every whole text: ``doc_id, token_ids``; with ``decode`` also the bytes that they stand for.

    ``token_ids`` is binary: little-endian unsigned 32-bit integers, as in token files.
    Every match of the split pattern is encoded by itself, and no special tokens are used.  A
    null or empty text has no ids; repeated rows are encoded alike.  ``decoded`` is made from
    the ids alone, in the same pass, which saves sending them to a second Python process.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for start, stop in slices(text_bytes(batch.column(1))[1], _SLICE):
                texts = batch.column(1).slice(start, stop - start).fill_null("").to_pylist()
                ids = pa.array([x.astype("<u4").tobytes() for x in encoder.encode(texts)], pa.binary())
                columns = {"doc_id": batch.column(0).slice(start, stop - start), "token_ids": ids}
                yield pa.RecordBatch.from_pydict(columns | ({"decoded": _decode(ids, vocabulary)} if decode else {}))

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(encode, "doc_id long, token_ids binary" + (", decoded binary" if decode else ""))


def _decode(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    token = vocabulary.tokens.__getitem__
    return pa.array([b"".join(map(token, np.frombuffer(x.as_py(), "<u4").tolist())) for x in token_ids], pa.binary())


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, token_ids`` with the bytes that the ids stand for, as ``decoded``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, _decode(part.column(1), vocabulary)], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids binary, decoded binary")
