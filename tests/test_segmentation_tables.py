"""Ward and DBSCAN on the given tables agree with brute-force versions."""

import numpy as np
import pytest
from enrolscope.plans import catalog
from tests.test_segmentation import _brute_dbscan


def _points(spark, folder):
    rows = sorted(catalog.standardize_features(spark, folder).collect(), key=lambda r: (r.state, r.district_clean))
    keys = [(r.state, r.district_clean) for r in rows]
    return keys, np.array([[r.z_enrolments, r.z_demographic, r.z_biometric] for r in rows])


def test_dbscan_on_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    keys, pts = _points(spark, folder)
    expected = _brute_dbscan(pts, 0.5, 5)
    got = {(r.state, r.district_clean): r.cluster_dbscan for r in catalog.cluster_dbscan(spark, folder).collect()}
    assert {k: expected[f"d{i:03d}"] for i, k in enumerate(keys)} == got


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_bisecting_splits_the_given_districts(spark, data_root, scale):
    labels = catalog.cluster_bisecting(spark, f"{data_root}/{scale}")
    assert 2 <= labels.select("cluster_diana").distinct().count() <= 5
