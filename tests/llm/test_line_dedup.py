"""Line deduplication against a plain version."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from enrolscope.llm.line_dedup import drop_repeated_lines, find_later

UPPER = {c: c + 32 for c in range(65, 91)}
SPACE = " \t\n\r\x0b\x0c"


def _key(line):
    return line.strip(SPACE).translate(UPPER)


def _plain(rows):
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(_key(line)) >= 10:
                first[_key(line)] = min(doc, first.get(_key(line), doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(_key(x)) < 10 or first[_key(x)] == doc]
        out.append((doc, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_repeated_lines_equal_a_plain_version(spark):
    rng = np.random.default_rng(8)
    shared = ["A license line that many share", " a LICENSE line that many share\t", "short", "ünïcödé ß", "ünïcödé ßß", "日本語日本語日本語日",
              "ÀÉ capital letters", "àé capital letters", "", "  ", "\x1fpadded by a unit separator", "padded by a unit separator"]
    rows = []
    for doc in range(1, 90):
        lines = [shared[i] for i in rng.integers(0, len(shared), rng.integers(1, 12))] + [f"own line {doc}"] * 2
        rows.append((doc, "\n".join(rng.permutation(lines))))
    rows += [(100, None), (101, ""), (102, "\n\n"), (None, shared[0]), (None, shared[0] + "\nelse"), (103, "\n".join([shared[0]] * 3000)),
             rows[4], (5, "the same document in another row\n" + shared[0]), (104, "the same document in another row\r")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_lines int").repartition(5)
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_lines_", "n_dropped"]
    assert sorted(((r[0], r[1], r[3], r[4]) for r in got.collect()), key=str) == _plain(rows)


def test_no_documents_have_no_lines(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_line_over_several_partitions_and_batches_has_one_first_document():
    rng = np.random.default_rng(3)
    rows = sorted((int(h), 0, int(d), 1, int(p)) for h, d, p in zip(
        rng.choice([1, 2, 3, 4, 5], 300, p=[0.05, 0.7, 0.05, 0.1, 0.1]), rng.integers(0, 40, 300), range(300)))
    least = defaultdict(lambda: 99)
    for h, _, d, *_ in rows:
        least[h] = min(least[h], d)
    expected = {(h, d, p) for h, _, d, _, p in rows if d > least[h]}
    for cuts in ([300], [1, 2, 300], list(range(10, 301, 29)) + [300]):
        drops, opened, edges, start = set(), set(), defaultdict(lambda: 99), 0
        for stop in cuts:
            part, start = rows[start:stop], stop
            batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part[i: i + 7])],
                                                  ["hash1", "hash2", "doc_id", "version", "place"]) for i in range(0, len(part), 7)]
            for batch in find_later(iter(batches)):
                for r in batch.to_pylist():
                    if r["found"] == 2:
                        edges[r["hash1"]] = min(edges[r["hash1"]], r["doc_id"])
                    else:
                        (opened if r["found"] else drops).add((r["hash1"], r["doc_id"], r["place"]))
        assert drops | {o for o in opened if o[1] > edges[o[0]]} == expected
