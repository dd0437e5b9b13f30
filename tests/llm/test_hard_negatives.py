"""Hard negatives against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrolscope.llm.hard_negatives import MiningRules, mine_hard_negatives
from enrolscope.llm.vectors import inner_products

SCHEMA = "vec_id long, label int, embedding array<float>, score int"


def _brute(rows, rules):
    rows = [(i, lab, [math.floor(256 * x) for x in v]) for i, lab, v, _ in rows
            if None not in (i, lab, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, own in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, lab) for i, lab, v in rows if i != anchor and len(v) == len(own))
        for s, positive, _ in [x for x in scored if x[2] == label][: rules.positives]:
            near = [x for x in scored if x[2] != label and -rules.percent * s <= -100 * x[0] <= -100 * s][: rules.negatives]
            out += [(anchor, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(near, 1)]
    return sorted(out)


def _rows(seed, n=400, size=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, size))
    vectors = (centres[rng.integers(0, 8, n)] + rng.normal(scale=0.3, size=(n, size))).astype(np.float32)
    vectors[50:90] = vectors[50]
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, rows[0][2], 1), (1010, 1, None, 1), (1020, 1, [None] * size, 1), (1030, 1, [math.nan] * size, 1),
           (1040, 2, [math.inf] * size, 1), (1050, 1, [], 1), (1060, 1, [0.5, 0.5], 1), (1061, 1, [0.5, 0.25], 1), (1062, 0, [0.5, 0.2], 1),
           (1070, 7, rows[3][2], 1), (1080, 1, [0.0] * size, 1), (None, 1, rows[3][2], 1)]
    return rows + odd


@pytest.mark.parametrize("rules", [MiningRules(), MiningRules(positives=3, negatives=2, percent=95, pivots=3, cluster_anchors=4,
                                                              task_bytes=2000, block_rows=64)])
def test_hard_negatives_equal_brute_force(spark, rules):
    rows = _rows(6)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, rules)
    assert sorted(tuple(r) for r in got.collect()) == _brute(rows, rules)


def test_no_vectors_have_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_anchors_stop_before_the_end_of_a_long_list(monkeypatch):
    from enrolscope.llm import hard_negatives as mining

    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(20_000, 8)) * 256)
    own = np.floor(vectors[:1] + rng.normal(size=(5, 8)))
    packed = {"ids": np.arange(5), "labels": np.zeros(5, np.int64), "vectors": own,
              "tops": np.full((5, 1), mining._MOST), "lows": np.full((5, 1), mining._LEAST)}
    cluster = mining._Cluster({k: v.tobytes() for k, v in packed.items()}, 5)
    compared = []
    monkeypatch.setattr(mining, "inner_products", lambda a, b: (compared.append(len(a)), inner_products(a, b))[1])
    cluster.walk(np.arange(100, 20_100), np.zeros(20_000, np.int64), vectors, True)
    best = np.argsort(-(vectors @ own[2]), kind="stable")[:5]
    assert sum(compared) < 10_000 and sorted(cluster.found[1][cluster.found[0] == 2] - 100) == sorted(best)


def test_inner_products_are_exact_at_any_size():
    a = np.array([[3.0, 1], [2.0**40 + 1, 5], [2.0**70, 0]])
    b = np.array([[1.0, -1], [2.0**20 + 1, 3], [0, 7]])
    assert inner_products(a[:2], b).tolist() == [[int(x[0]) * int(y[0]) + int(x[1]) * int(y[1]) for y in b] for x in a[:2]]
    with pytest.raises(OverflowError):
        inner_products(a, b)
