"""The source audit against a plain count of the same terms."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from enrolscope.llm.perfect_hash import PerfectHash, Terms, distinct, text_pieces
from enrolscope.llm.source_audit import AuditRules, audit_sources

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def _plain_audit(rows, min_docs, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        docs[lang].update(set(_terms(text)))
        counts[lang, source].update(_terms(text))
    out = set()
    share = lambda c, kept, t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept))
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = sum((counts[g] for g in groups if g[0] == lang), Counter())
        own = counts[lang, source]
        pairs = [(-sum(abs(share(own, kept, t) - share(counts[lang, o], kept, t)) for t in kept), o.encode())
                 for g, o in groups if g == lang and o != source]
        terms = [(share(whole, kept, t) - share(own, kept, t), t.encode()) for t in kept if own[t]]
        terms = sorted(x for x in terms if x[0] < 0)[:top]
        for part, found in (("pair", sorted(pairs)), ("term", terms)):
            out |= {(lang, source, part, item.decode(), -v, r) for r, (v, item) in enumerate(found, 1)}
    return out


def _rows():
    rng = np.random.default_rng(4)
    words = ["Water", "water", "straße", "日本", "a", "B", "b-c", "x1y", "été", "ÉTÉ", "the"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for i in range(160):
        lang, source = ["en", "de", None, "rare"][min(i % 7, 3)], ["hot", "hot", "s1", "s2", None][i % 5]
        rows.append((lang, source, " ".join(rng.choice(words, rng.integers(0, 30)))))
    return rows + [("en", "empty", None), ("en", "hot", ""), ("one", "s", "Only here"), ("en", "hot", "the " * 4000 + "end")] + rows[:5]


@pytest.mark.parametrize("bounds", [{}, {"part_terms": 4, "task_bytes": 200, "task_counters": 20, "compared_cells": 12}])
def test_audit_equals_a_plain_count(spark, bounds):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, terms int")
    got = {tuple(r) for r in audit_sources(docs, AuditRules(min_docs=12, top_terms=6, **bounds)).collect()}
    assert got == _plain_audit(rows, 12, 6)


def test_audit_of_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_long_texts_are_cut_between_terms():
    texts = ["Some words, then a loooooooooooooooooooong one", "", "x", "y z" * 9]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *[len(t) for t in texts]])
    found = defaultdict(list)
    for first, last, terms in text_pieces(data, offsets, 10):
        for i in range(first, last + 1):
            a, b = terms.bounds[i - first], terms.bounds[i - first + 1]
            found[i] += terms.strings().to_pylist()[a:b]
    assert [found[i] for i in range(4)] == [_terms(t) for t in texts]


def test_perfect_hash_has_a_slot_for_each_term_and_none_for_others():
    words = [f"t{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    data = np.frombuffer(" ".join(words + ["unknown"] * 50 + ["zz"]).encode(), np.uint8)
    terms = Terms(data, np.array([0, len(data)]))
    keys = tuple(k[:600] for k in terms.keys)
    sizes, bits, stored = PerfectHash.build(keys, terms.strings()[:600])
    slots = PerfectHash(np.array(sizes), bits, stored).slots(terms.keys, terms.strings())
    assert sorted(slots[:600]) == list(range(600)) and (slots[600:] == -1).all()
    assert stored.take(pa.array(slots[:600])).to_pylist() == words


def test_distinct_tells_terms_with_one_equal_hash_apart():
    keys = np.array([5, 5, 5, 7], np.uint64), np.array([1, 2, 1, 1], np.uint64)
    first, number = distinct(keys)
    assert sorted(first) == [0, 1, 3] and number[0] == number[2] != number[1]
