"""Stored results against the results API."""

import pytest

from pitwall.operators.reconcile import match_rows
from pitwall.plans import reconciliation as R
from pitwall.store import output_path
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    df = R.feed_reconciliation_job(spark, root)
    assert_same(df, root, R.FEED_RECONCILIATION_SQL)
    for r in df.collect():
        assert r.stored == r.equal + r.different + r.only_stored and r.in_feed == r.equal + r.different + r.only_feed
    differences = spark.read.parquet(output_path(spark, root, "feed_differences"))
    assert differences.select("raceId", "place").distinct().count() == sum(r.different for r in df.collect())
    assert differences.where("stored <=> feed").count() == 0
    assert "raceName" in spark.read.parquet(output_path(spark, root, "feed_races_unknown")).columns


def test_rows_pair_one_to_one(spark):
    """Made-up records with repeated and missing keys, and missing fields."""
    schema = "id long, name string, n double"
    left = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (2, "c", 2.0), (3, None, 1.0), (None, "x", 0.0), (4, "a", 1.0)], schema)
    right = spark.createDataFrame([(1, "a", 1.0), (2, "c", 2.0), (3, "", 1.0), (None, "x", 0.0), (5, "a", 1.0), (4, "A", None)], schema)
    found = sorted(((r.id, r.state, r.differences) for r in match_rows(left, right, ["id"], ["name", "n"]).collect()), key=str)
    assert [f[:2] for f in found] == [
        (1, "equal"), (2, "different"), (2, "only_left"), (3, "different"), (4, "different"), (5, "only_right"), (None, "only_left"), (None, "only_right"),
    ]
    assert [tuple(d) for d in found[4][2]] == [("name", "a", "A"), ("n", "1.0", None)]
    assert [tuple(d) for d in found[3][2]] == [("name", None, "")]


def test_unknown_races_are_listed(spark):
    races = spark.createDataFrame([(1, 2020, "Example Grand Prix")], "raceId long, year long, name string")
    feed = spark.createDataFrame([("2020", "Example Grand Prix"), ("2021", "Example Grand Prix"), (None, None)], "season string, raceName string")
    assert {tuple(r) for r in R.unknown_feed_races(feed, races).select("season", "raceName").collect()} == {("2021", "Example Grand Prix"), (None, None)}
