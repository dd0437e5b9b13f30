"""The whole corpus pipeline over small odd tables."""

import hashlib

import numpy as np
import pytest

import corpus_pipeline

WORDS = """the of and to in a is that it was for on are with as his they be at one have this from or had by but some what there we
can out other were all your when up use word how said an each she which do their time if will way about many then them would like so
these her long make thing see him two has look more day could go come did my sound no most number who over know water than call first
people may down side been now find head stand own page should country found answer school grow study still learn plant cover food sun
four thought let keep eye never last door between city tree cross since hard start might story saw far sea draw left late run""".split()


@pytest.fixture
def write(spark, tmp_path):
    def table(rows):
        frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _gone long, _mix_times int, _secrets int")
        frame.write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return table


def test_pipeline_over_odd_rows(spark, write):
    # Invented documents and an invented credential.
    key = hashlib.sha256(b"pipeline").hexdigest()[:24]
    rng = np.random.default_rng(12)
    texts = {i: " ".join(rng.choice(WORDS, 150)) + "." for i in range(12)}
    texts |= {20: texts[0], 21: texts[1] + f' token = "{key}"', 22: "", 23: None, 24: "| | |" * 400, 25: " ".join(rng.choice(WORDS, 60_000))}
    rows = [(i, t, ["en", None][i == 3], [None, "a", "b"][i % 3], None, 1, 1, 1) for i, t in texts.items()]
    digests = corpus_pipeline.run(spark, write(rows + [rows[2], (None, texts[4], "en", "a", 3, 1, 1, 1)])).collect()
    whole = {hashlib.sha256(t.encode()).hexdigest() for t in texts.values() if t}
    assert digests and all(r.n_tokens > 0 for r in digests)
    assert {r.doc_id for r in digests} <= set(texts) - {20, 21, 22, 23, 24} | {None}
    assert all(r.decoded_sha256 in whole for r in digests)


def test_pipeline_over_no_documents(spark, write):
    assert corpus_pipeline.run(spark, write([])).count() == 0
