"""Demand model features, split and fit on made-up panels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

PANEL_SCHEMA = ("month string, state string, district_clean string, age_0_5 long, age_5_17 long, "
                "age_18_greater long, bio_age_5_17 long, bio_age_17_ long")


def _months(n, skip=None):
    out = []
    y, m = 2024, 1
    while len(out) < n:
        label = f"{y}-{m:02d}"
        if label != skip:
            out.append(label)
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out


def test_split_on_the_tables(spark, data_root):
    from enrolscope.plans import catalog

    folder = f"{data_root}/sf0.01"
    split = catalog.holdout_split(spark, folder)
    counts = split.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).first()
    assert counts.n >= 200 and 0.15 <= counts.t / counts.n <= 0.25
    rows = catalog.demand_feature_rows(spark, folder)
    assert counts.n == rows.count()
    latest = rows.agg(F.max("month")).first()[0]
    profile = {r.table_name: r.rows for r in catalog.table_profile(spark, folder).collect()}
    assert profile["forecast"] == rows.where(F.col("month") == latest).count()
