"""Corpus operators and the queries over a folder against plain sequential versions."""

import zlib
from collections import Counter, defaultdict
from math import log2, sqrt

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from enrolscope.llm import mixing, quality, queries, toxicity
from enrolscope.llm.common import WORD_PATTERN


def served_one_by_one(rows, place, plan):
    """Times each document is taken by a queue that serves one document after another."""
    own = Counter()
    for _, source, size in rows:
        own[source] += size
    order = sorted(own, key=lambda s: (s is None, s))
    weight = {s: plan.weights[i % len(plan.weights)] for i, s in enumerate(order)}
    target, open_sources, left = {}, set(own), plan.budget_share * sum(own.values())
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit >= plan.max_epochs * own[s]}
        target |= {s: plan.max_epochs * own[s] if full else weight[s] * unit for s in full or open_sources}
        left -= sum(target[s] for s in full)
        open_sources = open_sources - full if full else set()
    finish, sent = [], defaultdict(int)
    for epoch in range(plan.max_epochs):
        for doc, source, size in sorted((r for r in rows if r[2]), key=lambda r: place[r[0], epoch]):
            sent[source] += size
            finish.append(((sent[source] - size / 2) / target[source], doc, size))
    times, mixed, budget = Counter(), 0, sum(target.values())
    for when, doc, size in sorted(finish):
        mixed += size
        if when <= 1 and mixed <= budget:
            times[doc] += 1
    return target, times


def test_mix_equals_a_sequential_queue(spark):
    rows = [(i, [None, "a", "b", "c", "d"][min(i % 11, 4)], i * 37 % 90) for i in range(900)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.MixPlan(slice_rows=50)
    hashed = sizes.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(1))).alias("epoch")).select(
        "doc_id", "epoch", F.pmod(F.xxhash64(F.lit(plan.seed), "doc_id", "epoch"), F.lit(1 << 40)).alias("place"))
    target, times = served_one_by_one(rows, {(r.doc_id, r.epoch): r.place for r in hashed.collect()}, plan)
    found = mixing.mix(sizes, plan).collect()
    assert {r.source: r.target for r in found} == pytest.approx(target)
    assert {r.doc_id: r.times for r in found} == {i: times[i] for i, *_ in rows}


CLASSES = [r"\p{Ll}", r"\p{Lu}", r"\p{Lt}|\p{Lm}|\p{Lo}|\p{M}", r"\p{N}", r"[.,;:!?'\"()\-]"]


def distance(counts, reference):
    """Jensen-Shannon distance of two histograms."""
    p, q = ([c / sum(h) for c in h] for h in (counts, reference))
    part = lambda a, b: sum(x * log2(2 * x / (x + y)) for x, y in zip(a, b) if x)
    return sqrt(max(0.0, (part(p, q) + part(q, p)) / 2))


def judged_one_by_one(docs, rules):
    """Whether the divergence rules keep each text that passes the base rules."""
    words = {i: regex.findall(WORD_PATTERN, text) for i, text, _ in docs}
    signs, common = {}, {}
    for i, w in words.items():
        kinds = Counter(next((k for k, c in enumerate(CLASSES) if regex.match(c, x)), len(CLASSES)) for x in "".join(w))
        signs[i] = [kinds[k] for k in range(len(CLASSES) + 1)]
        common[i] = [w.count(v) for v in rules.vocabulary]
        common[i].append(len(w) - sum(common[i]))
    total = lambda of, lang: [sum(x) for x in zip(*(of[i] for i, _, own in docs if own == lang))]
    kept = {}
    for i, _, lang in docs:
        n, reference = len("".join(words[i])), total(common, lang)
        own = [k for k, v in enumerate(rules.vocabulary) if v in rules.common_words[lang]]
        far = distance(common[i], reference)
        none = distance([0] * len(rules.vocabulary) + [1], reference)
        few = sum(common[i][k] for k in own) / len(words[i]) < sum(reference[k] for k in own) / sum(reference)
        odd_signs = n >= rules.min_characters and distance(signs[i], total(signs, lang)) > rules.max_character_distance + rules.character_allowance / n
        odd_words = len(words[i]) >= rules.min_histogram_words and (far > rules.max_word_distance or few and far > rules.wordless_part * none)
        kept[i] = not odd_signs and not odd_words
    return kept


def test_quality_verdict_equals_a_plain_version(spark):
    rng = np.random.default_rng(8)
    docs = []
    for i in range(160):
        lang = ("en", "fr")[i % 2]
        names = [f"{a}{b}{c}" for a in "bcdfghklmnprst" for b in "aeiouéß" for c in ("ring", "stel", "ʰ", "中", "No")]
        share = rng.choice([0.0, 0.1, 0.3, 0.5])
        text = [str(rng.choice(quality.COMMON_WORDS[lang] if rng.random() < share else names)) for _ in range(rng.integers(60, 200))]
        noise = rng.choice([0.0, 0.0, 0.2, 0.6])
        docs.append((i, " ".join(str(rng.choice(["|||", "90210", w.upper()])) if rng.random() < noise else w for w in text), lang))
    rules = quality.QualityRules(max_repeat_share=1.0)
    found = {r.doc_id: r.quality for r in quality.judge_quality(spark.createDataFrame(docs, "doc_id long, text string, lang string"), rules).collect()}
    expected = judged_one_by_one(docs, rules)
    assert {i: q.kept for i, q in found.items()} == expected and 20 < sum(expected.values()) < 140


def test_ngrams_are_of_characters():
    texts = ["Straße é中😀x", "", "ab", "aé中😀 yz", "éÉ"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    numbers, starts = toxicity.characters_of(data, offsets)
    assert np.diff(starts).tolist() == [len(t) for t in texts]
    number_of = defaultdict(set)
    for sign, number in zip("".join(texts), numbers.tolist()):
        number_of[sign].add(number)
    assert all(len(n) == 1 for n in number_of.values()) and len(set.union(*number_of.values())) == len(number_of)
    text, bucket = toxicity.ngrams_of(data, offsets, toxicity.ToxicityRules(n=3))
    assert Counter(text.tolist()) == {i: len(t) - 2 for i, t in enumerate(texts) if len(t) > 2}
    assert len(set(bucket.tolist()) & {bucket[text == 0][-2], bucket[text == 3][2]}) == 2


def test_held_out_documents_follow_their_checksum(spark):
    found = spark.range(300).select("id", queries.held_out(F.col("id")).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in found)


def test_site_rules_on_pages(spark, smallest):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{smallest}/pages.parquet").select("page_id", "url").collect()}
    found = queries.url_verdicts(spark, smallest).collect()
    assert {r.page_id for r in found} == set(urls)
    for r in found:
        host, path = regex.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "://").groups()
        fits = [s for s in rules if ("." + host.lower()).endswith("." + s.split("/")[0]) and path.startswith(s[s.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, rule, rules.get(rule, "allow"))
