"""Consistency of the segmentation views and the view parameters."""

from pyspark.sql import functions as F

from enrolscope.plans import catalog


def test_cluster_views_agree(spark, smallest):
    sizes = {r.label: r.district_count for r in catalog.cluster_sizes(spark, smallest).collect()}
    view = catalog.cluster_view(spark, smallest)
    assert sum(sizes.values()) == view.count() == catalog.district_service_metrics(spark, smallest).count()
    noise = {(r.state, r.district_clean) for r in view.where(F.col("cluster") == -1).collect()}
    outliers = {(r.state, r.district_clean) for r in catalog.density_outliers(spark, smallest).collect()}
    assert noise == outliers and sizes.get(-1, 0) == len(noise)


def test_state_filter_and_floor(spark, smallest):
    state = catalog.distinct_states(spark, smallest).orderBy("state").first().state
    view = catalog.district_ratio_view(spark, smallest, state=state, min_total=0).collect()
    assert view and all(r.state == state for r in view)
    everything = catalog.district_update_ratios(spark, smallest).where(F.col("state") == state).count()
    assert len(view) == everything
    top = catalog.top_update_pressure(spark, smallest, min_total=0, n=3).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(a.total_update_ratio >= b.total_update_ratio for a, b in zip(top, top[1:]))


def test_age_share_matrix_size_is_clamped(spark, smallest):
    assert catalog.age_share_matrix(spark, smallest, min_total=0, top_n=2).count() == 10
    assert catalog.age_share_matrix(spark, smallest, min_total=0, top_n=30).count() == 40
