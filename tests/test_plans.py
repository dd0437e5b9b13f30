"""Shapes of the physical plans: no Python in the hot path, pruned scans, bounded broadcasts."""

import pytest

from enrolscope.plans import catalog
from enrolscope.plans.data import ServiceData


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["district_update_ratios", "prepare_biometric_facts", "exclusion_watchlist",
                                  "district_month_panel", "monthly_service_balance", "centre_load"])
def test_no_python_evaluation(spark, smallest, name):
    plan = _plan(getattr(catalog, name)(spark, smallest))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, smallest):
    df = ServiceData(spark, smallest).lazy_rollup()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in text or "Scan parquet" in text
    assert "received_at" not in text and "source_file" not in text


def test_analyses_read_the_rollup_once(spark, smallest):
    df = catalog.service_kpis(spark, smallest)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" not in text


def test_area_dimension_is_broadcast(spark, smallest):
    df = ServiceData(spark, smallest).prepared("enrolment")
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)


def test_oversized_dimension_falls_back_to_shuffle(spark, smallest):
    from enrolscope.operators import prepare

    # Spark itself would broadcast a table this small.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data = ServiceData(spark, smallest)
    df = prepare.prepare_facts(data.raw("enrolment"), data.area_map, "enrolment", max_broadcast_rows=10)
    try:
        rows, text = df.count(), _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert rows == data.prepared("enrolment").count()
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
