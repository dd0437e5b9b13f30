"""Clustering and projection checked against small brute-force NumPy versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from enrolscope.operators.components import connected_components
from enrolscope.session import TableSpool


def _scaled(spark, points):
    rows = [("S", f"d{i:03d}", float(x), float(y), float(z)) for i, (x, y, z) in enumerate(points)]
    return spark.createDataFrame(rows, "state string, district_clean string, z_enrolments double, "
                                       "z_demographic double, z_biometric double")


def _partition(labels: dict) -> list:
    groups = {}
    for key, label in labels.items():
        groups.setdefault(label, set()).add(key)
    return sorted(sorted(g) for g in groups.values())


def _brute_ward(points, k):
    members = [[i] for i in range(len(points))]
    n, centres = np.ones(len(points)), points.astype(float)
    while len(members) > k:
        cost = n[:, None] * n / (n[:, None] + n) * ((centres[:, None] - centres) ** 2).sum(-1)
        np.fill_diagonal(cost, np.inf)
        a, b = sorted(np.unravel_index(cost.argmin(), cost.shape))
        members[a] += members.pop(b)
        n[a] += n[b]
        centres[a] = points[members[a]].mean(0)
        n, centres = np.delete(n, b), np.delete(centres, b, 0)
    return {f"d{m:03d}": c for c, group in enumerate(members) for m in group}


def test_components_of_a_long_chain_take_few_rounds(spark):
    spool = TableSpool(spark, "chain")
    rounds = []
    save = spool.save
    spool.save = lambda df, label: (rounds.append(label), save(df, label))[1]
    chain = spark.range(999).select((F.col("id") * 7919 % 1000).alias("k")).select(
        F.col("k").alias("a"), ((F.col("k") + 1) % 1000).alias("b"))
    roots = connected_components(chain, spool)
    assert roots.count() == 999 and roots.select("root").distinct().count() == 1
    assert rounds.count("links") < 20


def _brute_dbscan(points, eps, min_samples):
    d2 = ((points[:, None, :] - points[None, :, :]) ** 2).sum(-1)
    near = d2 <= eps * eps
    core = near.sum(1) >= min_samples
    comp = -np.ones(len(points), dtype=int)
    next_id = 0
    for i in range(len(points)):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], next_id
            while stack:
                j = stack.pop()
                for q in np.nonzero(near[j] & core)[0]:
                    if comp[q] < 0:
                        comp[q] = next_id
                        stack.append(q)
            next_id += 1
    # number clusters by smallest core member (points are in key order)
    order = {}
    for i in range(len(points)):
        if core[i] and comp[i] not in order:
            order[comp[i]] = len(order)
    labels = {}
    for i in range(len(points)):
        if core[i]:
            labels[i] = order[comp[i]]
        else:
            cands = [order[comp[j]] for j in np.nonzero(near[i] & core)[0]]
            labels[i] = min(cands) if cands else -1
    return {f"d{i:03d}": v for i, v in labels.items()}
