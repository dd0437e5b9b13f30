"""Every analysis with reference SQL gives the same rows as the SQL in DuckDB."""

import os

import pytest

from enrolscope.operators.sql import reference_sql
from enrolscope.plans import catalog
from tests.comparison import diff

BATCH = sorted(n for n in reference_sql() if hasattr(catalog, n))


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_at_smallest_scale(spark, smallest, name):
    assert diff(getattr(catalog, name)(spark, smallest), smallest, name) is None


ODD_CASES = ["clean_state_names", "clean_district_names", "build_pincode_area_map", "prepare_enrolment_facts",
             "prepare_biometric_facts", "prepare_centre_zones", "cleaning_rejects", "district_month_rollup",
             "district_update_ratios", "service_kpis", "monthly_service_balance", "exclusion_watchlist",
             "demand_feature_rows", "centre_load", "capacity_pressure", "executive_highlights", "top_centre_load",
             "export_result_csv", "audit_extract_files", "revision_impact", "district_name_variants",
             "national_capacity_plan", "reconciled_district_totals", "district_penetration", "pincode_service_coverage",
             "district_crosswalk", "district_scorecard", "plan_new_centres", "misplaced_pincodes", "demand_surges",
             "settled_district_totals"]
