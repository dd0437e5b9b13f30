"""The whole batch run behind the dashboard views.

Inputs are cleaned once and the prepared facts written; the district-month
rollup is computed once from them and written; every descriptive table is then
computed from the written rollup, which is a few rows per district and month.
The demand model and the segmentation run last.  The result is a manifest of
the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from enrolscope.operators import area, capacity, coverage, demand, prepare, segmentation, views
from enrolscope.operators.fact_table import write_by_month
from enrolscope.operators.rollup import district_month_rollup
from enrolscope.plans.data import ServiceData
from enrolscope.plans.forecast_job import DemandModelRun
from enrolscope.session import scratch_path
from enrolscope.sources.extracts import FACTS


def refresh_dashboard_tables(spark: SparkSession, inputs, out_dir: str | None = None) -> DataFrame:
    """Compute and write every analysis table; returns ``table_name, path, rows``."""
    out = (out_dir or scratch_path(spark, "dashboard")).rstrip("/")
    data = ServiceData(spark, inputs)
    written: list[tuple[str, str]] = []

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, path))
        return spark.read.parquet(path)

    save("pincode_area_map", data.area_map)
    prepared = {}
    for fact in FACTS:
        written.append((f"prepared_{fact}", f"{out}/prepared_{fact}"))
        prepared[fact] = write_by_month(data.prepared(fact), written[-1][1])
    save("cleaning_rejects", prepare.cleaning_rejects(data.raw_facts()))
    zones = save("centre_zones", data.zones)
    rollup = save("district_month_rollup", district_month_rollup(prepared))

    metrics = save("district_service_metrics", demand.district_service_metrics(rollup))
    ratios = save("district_update_ratios", demand.district_update_ratios(metrics))
    shares = save("district_age_shares", coverage.district_age_shares(rollup))
    save("state_age_shares", coverage.state_age_shares(rollup))
    balance = save("monthly_service_balance", demand.monthly_service_balance(rollup))
    save("service_kpis", demand.service_kpis(rollup))
    save("update_dominant_months", demand.update_dominant_months(balance))
    hotspots = save("update_hotspots", demand.update_hotspots(ratios))
    save("exclusion_watchlist", area.exclusion_watchlist(rollup))
    load = save("centre_load", capacity.centre_load(ratios, zones))
    save("capacity_pressure", capacity.capacity_pressure(load))
    save("executive_highlights", views.executive_highlights(shares, hotspots, load))

    run = DemandModelRun(data.use_rollup(rollup))
    save("latest_month_forecast", run.forecast())
    save("holdout_metrics", run.metrics())
    save("feature_importance", run.importance())
    save("segment_districts", segmentation.segment_districts(metrics).select(*segmentation.SEGMENT_COLUMNS))

    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("path", T.StringType())])
    manifest = spark.createDataFrame(written, schema)
    counts = None
    for name, path in written:
        c = spark.read.parquet(path).groupBy().count().selectExpr(f"'{name}' AS table_name", "count AS rows")
        counts = c if counts is None else counts.unionByName(c)
    return manifest.join(counts, "table_name")
