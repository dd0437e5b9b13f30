"""Preparation steps write their tables where asked and return the written rows."""

import pytest

from enrolscope.plans import catalog
from tests.comparison import normalized


@pytest.mark.parametrize("name", ["build_pincode_area_map", "prepare_enrolment_facts", "cleaning_rejects", "district_month_rollup"])
def test_table_is_written(spark, smallest, tmp_path, name):
    out = str(tmp_path / name)
    returned = getattr(catalog, name)(spark, smallest, out_dir=out)
    assert returned.count() > 0
    assert normalized(returned.collect()) == normalized(spark.read.parquet(out).select(*returned.columns).collect())
