"""The batch refresh writes every analysis table, equal to the standalone analyses."""

from enrolscope.plans import catalog
from enrolscope.plans.refresh import refresh_dashboard_tables
from tests.comparison import normalized


def test_refresh_writes_every_table(spark, smallest, tmp_path):
    manifest = {r.table_name: (r.path, r.rows) for r in
                refresh_dashboard_tables(spark, smallest, str(tmp_path / "dash")).collect()}
    expected = {"pincode_area_map", "prepared_enrolment", "prepared_demographic", "prepared_biometric",
                "cleaning_rejects", "centre_zones", "district_month_rollup", "district_service_metrics", "district_update_ratios",
                "district_age_shares", "state_age_shares", "monthly_service_balance", "service_kpis",
                "update_dominant_months", "update_hotspots", "exclusion_watchlist", "centre_load",
                "capacity_pressure", "executive_highlights", "latest_month_forecast", "holdout_metrics",
                "feature_importance", "segment_districts"}
    assert set(manifest) == expected
    for name in ("district_update_ratios", "update_hotspots", "exclusion_watchlist", "centre_load",
                 "monthly_service_balance"):
        written = spark.read.parquet(manifest[name][0])
        direct = getattr(catalog, name)(spark, smallest)
        assert normalized(written.select(*direct.columns).collect()) == normalized(direct.collect())
    assert manifest["segment_districts"][1] == manifest["district_service_metrics"][1]
    assert manifest["feature_importance"][1] == 15
