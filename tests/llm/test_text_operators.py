"""The corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from enrolscope.llm import bpe, mixing, ngram_join, quality, secret_scan, suffix_dedup, toxicity
from enrolscope.llm.common import WORD_PATTERN

SCHEMA = "doc_id long, text string, lang string, source string, quality string"
PROSE = ["the cat sat on the mat and it was happy with the day in the sun", "for a long time that is what it was to be in the house of glass"]


def _words(text):
    return re.findall(WORD_PATTERN, text or "")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty texts, one very long text, repeated rows and a clashing column name."""
    long = " ".join(f"word{i * 7919 % 5003}" for i in range(30_000))
    near = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(PROSE * 6), "en", "a", "x"), (1, " ".join(PROSE * 6), "en", "a", None), (2, None, "en", None, "x"),
            (3, "", None, "b", "x"), (4, " \n\t ", "de", "b", "x"), (5, long, "en", "b", "x"), (6, "one two", None, None, None),
            (7, "one two", "fr", "a", "x"), (8, " ".join(near), "en", "a", "x"), (9, " ".join([*near[:100], "x", *near[101:]]), "en", "b", "x"),
            (10, "SHOUT!! %%% " * 80, "en", "a", "x"), (10, "SHOUT!! %%% " * 80, "en", "a", "x"), (None, "no id here", "en", "a", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _repeat_words(words):
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(grams)
    return len({i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(3)})


def test_quality_counts(spark, odd_docs):
    judged = quality.judge_quality(odd_docs)
    assert judged.columns == [*odd_docs.columns, "quality_"]
    for row in judged.collect():
        q, text, words = row.quality_, row.text or "", _words(row.text)
        lines = [line for line in text.split("\n") if _words(line)]
        assert (q.n_words, q.word_chars) == (len(words), sum(map(len, words)))
        assert q.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert q.n_dup_lines == len(lines) - len(set(lines))
        assert q.n_repeat_words == _repeat_words(words)
        assert q.base_failed == (len(words) < 50 or 2 * q.n_repeat_words > len(words))
        assert not (q.base_failed and q.kept)
    assert quality.keep_good_documents(_empty(spark)).count() == 0


def test_repeated_windows_of_a_long_text(spark):
    rng = np.random.default_rng(31)
    words = [f"w{i}" for i in rng.integers(0, 120, quality.LONG_TEXT + 3000)]
    docs = spark.createDataFrame([(1, " ".join(words), "en")], "doc_id long, text string, lang string")
    assert quality.judge_quality(docs).first().quality.n_repeat_words == _repeat_words(words)


def test_quality_rejects_what_is_unlike_prose(spark):
    rng = np.random.default_rng(1)
    vocabulary = [*quality.COMMON_WORDS["en"], *(f"{a}{b}ing" for a in "bcdfg" for b in "aeiou")]
    text = lambda: " ".join(rng.choice(vocabulary, 150))
    rows = [(i, text()) for i in range(40)] + [(40, text().upper()), (41, text().replace(" ", " | "))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good_documents(docs).collect()} == set(range(40))


def test_quality_rejects_text_without_common_words(spark):
    rng = np.random.default_rng(2)
    names = [f"{a}{b}{c}" for a in "bcdfghklmn" for b in "aeiou" for c in ("ring", "stel")]
    text = lambda lang: " ".join(rng.choice([*quality.COMMON_WORDS.get(lang, []), *names], 300))
    # Most German texts are lists of names here, which must not count against the prose.
    rows = [(i, text("en"), "en") for i in range(40)] + [(40, text(None), "en")]
    rows += [(50 + i, text("de"), "de") for i in range(4)] + [(60 + i, text(None), "de") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = {r.doc_id: r.quality for r in quality.judge_quality(docs).collect()}
    assert not judged[40].kept and not judged[40].base_failed and judged[40].character_distance < 0.1
    assert all(judged[i].kept for i in [*range(40), *range(50, 54)])
    assert not any(judged[60 + i].kept for i in range(20))


def test_quality_keeps_short_prose_with_one_token(spark):
    rng = np.random.default_rng(4)
    vocabulary = [*quality.COMMON_WORDS["en"], *(f"{a}{b}ing" for a in "bcdfg" for b in "aeiou")]
    text = lambda n: " ".join(rng.choice(vocabulary, n))
    # The token is made up for this test.
    rows = [(i, text(150)) for i in range(40)] + [(40, f"{text(60)} {'7302918465' * 4}"), (41, text(60).upper())]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    judged = {r.doc_id: r.quality for r in quality.judge_quality(docs).collect()}
    assert judged[40].word_chars >= 200 and judged[40].character_distance > 0.22 and judged[40].kept
    assert not judged[41].kept


def test_mix_reaches_the_targets(spark, odd_docs):
    rows = [(i, f"s{i % 7 if i % 3 else 0}" if i % 50 else None, i % 90) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.MixPlan(slice_rows=100)
    mixed = mixing.mix(sizes, plan).toPandas()
    mixed["taken"] = mixed.times * mixed["size"]
    by_source = mixed.groupby("source", dropna=False).agg(own=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert len(mixed) == 3000 and mixed.times.max() <= 2
    assert abs(by_source.target.sum() - 1.5 * by_source.own.sum()) < 1 and (by_source.target <= 2 * by_source.own).all()
    assert ((by_source.taken - by_source.target).abs() <= 180).all()
    again = mixing.mix(sizes.repartition(5), plan).toPandas()
    assert dict(zip(again.doc_id, again.times)) == dict(zip(mixed.doc_id, mixed.times))
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns and mixing.mix_documents(_empty(spark)).count() == 0


def _classes(rows, n=5, similarity=0.8):
    sets = {}
    for i, text in rows:
        w = _words(text)
        sets[i] = {tuple(w[k:k + n]) for k in range(max(len(w) - n + 1, 1))} if w else set()
    links, root = Counter(), {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (root[i], links[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark, odd_docs):
    rng = np.random.default_rng(3)
    base = [f"t{k}" for k in range(120)]
    rows = [(i, " ".join(w if rng.random() > 0.01 else f"e{rng.integers(99)}" for w in base)) for i in range(60)]
    rows += [(100 + i, " ".join(rng.choice(base, 60))) for i in range(30)] + [(200, rows[3][1]), (201, None), (202, "a b"), (203, "a  b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block_words in (200_000, 1000):
        found = ngram_join.ngram_classes(docs, ngram_join.JoinRules(recall=0.99999, block_words=block_words)).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in found} == _classes(rows)
    kept = ngram_join.drop_near_duplicates(odd_docs)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 2, 3, 4, 5, 6, 8, 10, 10]
    assert ngram_join.ngram_classes(_empty(spark)).count() == 0


def test_repeated_bytes_match_brute_force(spark, odd_docs):
    rows = [(1, "-" * 500), (2, "a" * 99), (3, "a" * 100), (4, "x" + "a" * 100), (5, "ab" * 200 + "-" * 130), (6, None),
            (7, "\0" * 150 + "b"), (8, "é" * 120), (9, "y" + "é" * 120), (10, "\0" * 120), (11, ("abc" * 9 + "q") * 12), (12, "-" * 500)]
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            removed[p:p + 100] |= data[p:p + 100] in seen
            seen.add(data[p:p + 100])
        expected[i] = bytes(b for b, gone in zip(data, removed) if not gone)
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.begin for s in r.spans) for r in found)
    assert suffix_dedup.remove_repeats(odd_docs).count() == odd_docs.count()
    unnamed = spark.createDataFrame([(None, rows[0][1]), (None, rows[0][1])], "doc_id long, text string")
    assert [r.kept.decode() for r in suffix_dedup.remove_repeats(unnamed).collect()] == [rows[0][1]] * 2
    assert suffix_dedup.remove_repeats(_empty(spark)).count() == 0


def test_a_passage_in_most_documents_is_dealt_over_tasks(spark):
    rng = np.random.default_rng(11)
    letters = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    passage, ends = letters(160), [letters(90) for _ in range(5)]
    rows = [(i, letters(60) + passage + ends[i % 5] + letters(40)) for i in range(200)] + [(200 + i, "=" * (150 + i)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rules = suffix_dedup.RepeatRules(task_pieces=40)
    seen, expected = set(), {}
    for i, text in rows:
        spans = [p for p in range(len(text) - 99) if text[p:p + 100] in seen or seen.add(text[p:p + 100])]
        gone = {b for p in spans for b in range(p, p + 100)}
        expected[i] = "".join(c for b, c in enumerate(text) if b not in gone)
    found = suffix_dedup.remove_repeats(docs, rules).collect()
    assert {r.doc_id: r.kept.decode() for r in found} == expected

    runs = spark.createDataFrame([(7, i, 0, 50, 1) for i in range(1000)] + [(8, i, 60, 90, 1) for i in range(9)],
                                 "marker long, doc_id long, first long, last long, times long")
    parts = {(r.marker, r.part): r["count"] for r in suffix_dedup.deal_runs(runs, rules).groupBy("marker", "part").count().collect()}
    assert sum(parts.values()) == 1009 and parts[8, -1] == 9 and max(parts.values()) <= rules.task_pieces


def test_tokens_equal_a_reference_encoder(spark, odd_docs):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    vocabulary = bpe.Vocabulary.read(spark, path)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    reference = tiktoken.Encoding("reference", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["", " x", " ", "  ", " \n a\x1c b \x1c  c\u00a0 d\x85f \u2003 g", "a" * 100_001, "don't 'll''s \n\n  x \n y", "ababab" * 5000,
             "=-" * 3000 + " " * 500, "<|endoftext|>", "日本語テキスト" * 30, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    encoded = bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).collect()
    expected = Counter((tuple(reference.encode_ordinary(t or "")), hashlib.sha256((t or "").encode()).hexdigest())
                       for _, t in docs.collect())
    assert Counter((tuple(np.frombuffer(r.token_ids, "<u4").tolist()), hashlib.sha256(r.decoded).hexdigest())
                   for r in encoded) == expected
    at_once = bpe.encode_documents(docs, vocabulary, decode=True).collect()
    assert sorted(map(str, at_once)) == sorted(map(str, encoded))


def test_secrets_are_removed(spark, odd_docs):
    # Made-up credentials and card numbers, for this test only.
    key = lambda i: hashlib.sha256(str(i).encode()).hexdigest()[:24]
    rows = [(i, f'before token = "{key(i)}" after') for i in range(60)] + [(100 + i, f"card {4 * 10**15 + i * 7919} paid") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in secret_scan.remove_secrets(docs).collect()}
    assert len(texts) == 120 and not any(key(i) in texts[i] for i in range(60))
    assert all(texts[i] == dict(rows)[i] for i in range(100, 160))
    assert sorted(map(str, secret_scan.remove_secrets(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))
    assert secret_scan.scan_secrets(_empty(spark)).count() == 0


def test_secrets_of_any_length_and_signs(spark):
    # Made-up credentials and texts, for this test only.
    texts = {'login with password = "hunter2!" please': 'login with password = "[secret removed]" please', "pwd=Winter2024?\nnext": "pwd=[secret removed]\nnext",
             "The password: required for all users.": None, "token: string, the name of the user": None, "Her secret = cake, she said": None,
             "commit 3f786850e387550fdab836ed7e6dc881de23001b fixed it": None, "see data/report/table-12 and order 4929963689861572": None}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in secret_scan.remove_secrets(docs).collect()}
    assert cleaned == {i: after or before for i, (before, after) in enumerate(texts.items())}


def test_secret_filter_on_held_out_findings(spark):
    rules = secret_scan.SecretRules()
    model = secret_scan.train_secret_filter(secret_scan.planted_findings(spark, rules.planted, rules.seed), rules)
    judged = model.transform(secret_scan.candidate_features(secret_scan.planted_findings(spark, 3000, 99)))
    counts = Counter((r.label, int(r.prediction)) for r in judged.select("label", "prediction").collect())
    assert counts[1, 1] > 0.97 * 1500 and counts[0, 0] > 0.97 * 1500
    with pytest.raises(ValueError):
        secret_scan.train_secret_filter(secret_scan.planted_findings(spark, 100, 1).where("label = 0"), rules)


def test_secrets_are_removed_without_doc_id(spark):
    # Made-up credentials, for this test only.
    keys = [hashlib.sha256(bytes([i])).hexdigest()[:24] for i in range(5)]
    docs = spark.createDataFrame([(None, f'token = "{k}" after') for k in keys], "doc_id long, text string")
    assert [r.text for r in secret_scan.remove_secrets(docs).collect()] == ['token = "[secret removed]" after'] * 5


def test_toxicity_on_held_out_texts(spark, odd_docs):
    rng = np.random.default_rng(5)
    words = [f"{a}{b}{c}" for a in ("lor", "mip", "tas", "ven") for b in "aeiou" for c in ("n", "st", "rk")]
    rows = [(i, " ".join([*rng.choice(words, 60), *(["bloxhead"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, model).where("doc_id >= 300").collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in scored)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd_docs, model).collect())
    untrained = toxicity.train_toxicity(docs, docs.where("toxic = 5"))
    assert {r.score for r in toxicity.score_toxicity(docs, untrained).collect()} == {0.5}
