"""A run reduces the facts once, however many tables it derives from them."""

import pytest

from enrolscope.operators import rollup
from enrolscope.plans import catalog
from enrolscope.plans.data import ServiceData


@pytest.fixture
def reductions(monkeypatch):
    calls = []
    original = rollup.district_month_rollup
    monkeypatch.setattr(rollup, "district_month_rollup", lambda prepared: calls.append(sorted(prepared)) or original(prepared))
    return calls


def test_table_profile_reduces_facts_once(spark, smallest, reductions):
    profile = {r.table_name: r.rows for r in catalog.table_profile(spark, smallest).collect()}
    assert len(reductions) == 1
    data = ServiceData(spark, smallest)
    assert all(profile[fact] == data.prepared(fact).count() for fact in ("enrolment", "demographic", "biometric"))


def test_cluster_sizes_reduce_facts_once(spark, smallest, reductions):
    assert catalog.cluster_sizes(spark, smallest, "cluster_diana").count() > 0
    assert len(reductions) == 1


def test_part_of_a_rollup_comes_from_the_whole(spark, smallest, reductions):
    data = ServiceData(spark, smallest)
    data.rollup()
    part = data.rollup("enrolment")
    assert len(reductions) == 1
    assert part.exceptAll(ServiceData(spark, smallest).rollup("enrolment")).count() == 0
