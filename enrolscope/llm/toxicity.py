"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A logistic regression learns from which n-grams a labelled text contains.  Each n-gram
counts with its log-count ratio between toxic and other texts, so rare but telling ones
weigh more than common ones.  The model is fitted on a bounded sample and is one small
table of weights, which every task uses to score whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolscope.llm.texthash import random_odd, slices, text_bytes


@dataclass(frozen=True)
class ToxicityRules:
    """Parameters of model and fit.

    ``max_per_label`` labelled texts of each kind are learnt from at most, chosen by a
    hash of ``doc_id``.  N-grams in fewer than ``min_texts`` of them, or with a ratio
    nearer to 0 than ``min_ratio``, are left out.
    """

    n: int = 5
    buckets_log2: int = 20
    max_per_label: int = 4000
    min_texts: int = 8
    min_ratio: float = 0.7
    smoothing: float = 1.0
    penalty: float = 3e-4
    steps: int = 200
    threshold: float = 0.7


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def characters_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of UTF-8 texts, A-Z lower-cased and white space equal, and the texts' offsets in characters."""
    lower = _LOWER[data].astype(np.uint32)
    leads = (data & 0xC0) != 0x80
    if leads.all():
        return lower, offsets
    starts = np.flatnonzero(leads)
    characters = lower[starts]
    more = np.arange(len(starts))
    for k in range(1, 4):
        more = more[starts[more] + k < len(data)]
        more = more[~leads[starts[more] + k]]
        characters[more] = characters[more] << np.uint32(6) | data[starts[more] + k] & np.uint32(0x3F)
    return characters, np.concatenate([[0], np.cumsum(leads)])[offsets]


def ngrams_of(data: np.ndarray, offsets: np.ndarray, rules: ToxicityRules) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every n-gram of characters, in order."""
    lower, offsets = characters_of(data, offsets)
    count = max(len(lower) - rules.n + 1, 0)
    total = np.zeros(count, np.uint32)
    for k, factor in enumerate(random_odd(23, rules.n)):
        total += lower[k: k + count] * np.uint32(factor >> np.uint64(32))
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x9E3779B1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    inside = offsets[1:][text] - np.arange(count) >= rules.n
    return text[inside], (total >> np.uint32(32 - rules.buckets_log2))[inside]


class ToxicityModel:
    """Weights per n-gram bucket and a constant."""

    def __init__(self, weights: np.ndarray, constant: float, rules: ToxicityRules):
        self.weights, self.constant, self.rules = weights, constant, rules

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of the toxic label for each text."""
        text, bucket = ngrams_of(data, offsets, self.rules)
        telling = self.weights[bucket] != 0
        found = np.unique(text[telling] << self.rules.buckets_log2 | bucket[telling])
        total = np.bincount(found >> self.rules.buckets_log2, self.weights[found & (2 ** self.rules.buckets_log2 - 1)],
                            len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self.constant, -30, 30)))


def _fit(texts: pa.Array, toxic: np.ndarray, rules: ToxicityRules) -> ToxicityModel:
    size = 2 ** rules.buckets_log2
    if not 0 < toxic.sum() < len(toxic):
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return ToxicityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))), rules)
    data, offsets = text_bytes(texts)

    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Text number and bucket of every n-gram that a text contains, some texts at a time."""
        for start, stop in slices(offsets, 1_000_000):
            part = offsets[start: stop + 1]
            text, bucket = ngrams_of(data[part[0]: part[-1]], part - part[0], rules)
            found = np.unique(text << rules.buckets_log2 | bucket)
            yield (found >> rules.buckets_log2) + start, found & (size - 1)

    # Counting first and reading the texts again keeps only telling n-grams in memory.
    in_toxic, in_other = np.zeros(size), np.zeros(size)
    for text, bucket in pairs():
        in_toxic += np.bincount(bucket[toxic[text]], minlength=size)
        in_other += np.bincount(bucket[~toxic[text]], minlength=size)
    share = lambda counts, texts: (counts + rules.smoothing) / (texts + 2 * rules.smoothing)
    ratio = np.log(share(in_toxic, toxic.sum()) / share(in_other, (~toxic).sum()))
    used = (in_toxic + in_other >= rules.min_texts) & (np.abs(ratio) >= rules.min_ratio)
    place = np.cumsum(used) - 1
    telling = [(text[used[bucket]], bucket[used[bucket]]) for text, bucket in pairs()]
    row, bucket = (np.concatenate(x) for x in zip(*telling))
    column, value = place[bucket], ratio[bucket]
    # Adam on the logistic loss, both labels weighing the same.
    importance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    weights = np.zeros(int(used.sum()) + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rules.steps + 1):
        total = np.bincount(row, value * weights[column], len(toxic)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic) * importance
        slope = np.append(np.bincount(column, value * error[row], len(weights) - 1) + rules.penalty * weights[:-1], error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.03 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    table = np.zeros(size, np.float32)
    table[used] = weights[:-1] * ratio[used]
    return ToxicityModel(table, float(weights[-1]), rules)


def train_toxicity(docs: DataFrame, labels: DataFrame, rules: ToxicityRules = ToxicityRules()) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id, toxic``) marks with 0 or 1.

    The labelled sample is bounded, so it is joined by broadcast and fitted on the driver.
    With labels of one kind only, or none, every text gets the same score.
    """
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(order, "doc_id").limit(rules.max_per_label)
              for kind in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).select(F.col("doc_id").alias("_labelled"), "toxic"))
    rows = docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("_labelled")).select(
        "doc_id", "text", "toxic").toArrow().sort_by("doc_id").combine_chunks()
    texts = rows["text"].combine_chunks()
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return _fit(texts, rows["toxic"].to_numpy() == 1, rules)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every whole text; nulls and empty texts score as texts without n-grams.

    ``score`` is from 0 to 1; ``predicted`` is 1 from the rules' threshold on.  Repeated
    rows score alike.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for start, stop in slices(offsets, 2_000_000):
                part = offsets[start: stop + 1]
                scores = model.score(data[part[0]: part[-1]], part - part[0])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), pa.array(scores)],
                                                 ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= model.rules.threshold).cast("int"))
