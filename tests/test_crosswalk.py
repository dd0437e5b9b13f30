"""Hand-made cases for the analyses by official district and for settled extracts."""

import datetime as dt

import pytest

from enrolscope.operators import crosswalk, settlement

NAMES = "state string, district_code int, district_name string"
PLACES = "state string, district_clean string"


def test_names_match_their_district_or_none(spark):
    names = spark.createDataFrame([
        ("Bihar", 1, "Patna"), ("Bihar", 1, "Patna City"), ("Bihar", 2, "Gaya"), ("Bihar", 3, "Goya"), ("Bihar", 4, "*"),
        ("Bihar", 5, "Siwan"), ("Bihar", 6, "Siwān"), ("Goa", 7, "Patna")], NAMES)
    expected = {"patna": ("equal", 1), "patnacity": ("equal", 1), "paatna": ("equal", 1), "patno": ("near", 1), "ptna": ("near", 1),
                "patnas": ("near", 1), "gxya": ("none", None), "gaya": ("equal", 2), "siwan": ("none", None),
                "pants": ("none", None), "-": ("none", None), "x" * 700: ("none", None)}
    places = spark.createDataFrame([("Bihar", p) for p in expected], PLACES)
    found = {r.district_clean: (r.match, r.district_code) for r in crosswalk.match_districts(places, names).collect()}
    assert found == expected


def given_one_by_one(rows, budget):
    """New centres per district code when each goes to the district with the highest load."""
    given = {code: 0 for code, *_ in rows}
    for _ in range(budget if rows else 0):
        code = min(rows, key=lambda r: (-r[1] / (r[2] + given[r[0]]), r[0]))[0]
        given[code] += 1
    return given


@pytest.mark.parametrize("rows", [
    [(1, 1000, 2.0), (2, 1000, 2.0), (3, 10, 5.0), (4, 0, 1.0)], [(1, 0, 3.0), (2, 0, 1.0)], [(7, 5, 0.5)], [],
    [(i, (i * 7919) % 1000, 1.0 + i % 9) for i in range(40)]])
@pytest.mark.parametrize("budget", [0, 1, 37])
def test_new_centres_equal_giving_them_one_by_one(spark, rows, budget):
    card = spark.createDataFrame([("Bihar", c, "d", d, n) for c, d, n in [*rows, (99, 10**6, 0.0)]],
                                 NAMES + ", total_demand long, centre_count double")
    found = {r.district_code: r.new_centres for r in crosswalk.plan_new_centres(card, budget).collect()}
    assert found == given_one_by_one(rows, budget)


def test_lines_delivered_again_count_once(spark):
    # Made-up lines: one comes twice in its first file and once in a revision, one only in the revision.
    may, june = dt.datetime(2025, 5, 3), dt.datetime(2025, 6, 3)
    twice, new, dropped = ("01-04-2025", "Bihar", "Patna", None, 3, None), ("x", "bihar ", "Patna", "1", 1, 1), ("x", "?", "Patna", "1", 1, 1)
    schema = ("date string, state string, district string, pincode string, bio_age_5_17 long, bio_age_17_ long, "
              "source_file string, received_at timestamp")
    lines = [(*twice, "a.csv", may)] * 2 + [(*twice, "a_rev1.csv", june), (*new, "a_rev1.csv", june), (*dropped, "a.csv", may)]
    raw = spark.createDataFrame(lines, schema)
    again = raw.unionByName(spark.createDataFrame([(*x[:6], "again-" + x[6], x[7]) for x in lines], schema))
    for delivered in (raw, again):
        settled = settlement.settled_lines(delivered, "biometric")
        assert settled.columns == raw.columns
        assert sorted(tuple(r) for r in settled.select("state", "source_file").collect()) == [
            ("Bihar", "a.csv"), ("Bihar", "a.csv"), ("bihar ", "a_rev1.csv")]
        totals = settlement.settled_district_totals({"biometric": delivered}, {"biometric": settled}).collect()
        assert {(r.month, r.settled_lines, r.settled_total) for r in totals} == {("2025-04", 2, 6), (None, 1, 2)}
        assert sum(r.delivered_lines for r in totals) == delivered.count() * 4 // 5


LINES = ("date string, state string, district string, pincode string, bio_age_5_17 long, bio_age_17_ long, "
         "source_file string, received_at timestamp")


def test_lines_are_shuffled_once_unless_their_district_is_busy(spark):
    # Made-up lines with nulls; one file has lines with and without a time.
    may, june = dt.datetime(2025, 5, 3), dt.datetime(2025, 6, 3)
    often, rare = ("01-04-2025", "Bihar", "Patna", None, 3, None), (None, "Goa", "North Goa", "1", None, 1)
    raw = spark.createDataFrame([(*often, "b.csv", may)] * 5 + [(*often, "b.csv", None), (*often, "a.csv", june), (*rare, "b.csv", june),
                                 (*rare, "a.csv", june), (*rare, "a.csv", None)], LINES)
    expected = [("Bihar", "b.csv", may)] * 6 + [("Goa", "a.csv", june)] * 2
    busy = settlement.busy_districts(settlement.district_totals({"biometric": raw}), least=3)
    assert busy == {"biometric": ["patna"]}
    assert settlement.busy_districts(settlement.district_totals({"biometric": raw})) == {}
    for places, shuffles in (((), 1), (busy["biometric"], 3), (["north goa"], 3)):
        settled = settlement.settled_lines(raw, "biometric", places)
        assert settled._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == shuffles
        assert sorted(tuple(r) for r in settled.select("state", "source_file", "received_at").collect()) == expected
