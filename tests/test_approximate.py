"""Approximate percentiles keep their stated rank error."""

from pyspark.sql import functions as F

from enrolscope.plans import catalog


def test_approximate_quartiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = {r.area_type: r for r in catalog.approx_area_share_distribution(spark, folder).collect()}
    exact = {r.area_type: r for r in catalog.area_share_distribution(spark, folder).collect()}
    watch = catalog.exclusion_watchlist(spark, folder).where(F.col("total_enrolments") >= 100)
    assert set(approx) == set(exact)
    for area, row in approx.items():
        shares = sorted(r.child_enrolment_share for r in watch.where(F.col("area_type") == area).collect())
        n = len(shares)
        assert (row.districts, row.min_share, row.max_share) == (n, exact[area].min_share, exact[area].max_share)
        for q, value in ((0.25, row.q1_share), (0.5, row.median_share), (0.75, row.q3_share)):
            position = q * (n - 1) + 1
            ranks = [i + 1 for i, v in enumerate(shares) if v == value]
            assert ranks, f"{value} is not a share of {area}"
            assert min(abs(r - position) for r in ranks) <= 0.01 * n + 1e-9


def test_approximate_watchlist_keeps_exact_values(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cols = ["state", "district_clean", "area_type", "total_enrolments", "child_enrolment_share"]
    approx = catalog.approx_exclusion_watchlist(spark, folder)
    exact = catalog.exclusion_watchlist(spark, folder)
    assert sorted(approx.select(*cols).collect()) == sorted(exact.select(*cols).collect())
