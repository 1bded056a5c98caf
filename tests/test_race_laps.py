"""Pace, running order and tyre strategies from timing laps."""

import datetime

import pytest

from pitwall.plans import race_laps as R
from tests.oracle import assert_same

CASES = [
    (R.timed_pace_features_job, R.TIMED_PACE_FEATURES_SQL),
    (R.race_running_order_job, R.RACE_RUNNING_ORDER_SQL),
    (R.tyre_strategies_job, R.TYRE_STRATEGIES_SQL),
    (R.rain_pace_job, R.RAIN_PACE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    df = job(spark, root)
    assert_same(df, root, sql)
    assert df.count() > 0


def test_cars_side_by_side(spark):
    """Two cars that finish a made-up lap together share a position; the next one's gap is to both."""
    at = datetime.datetime(2020, 5, 3, 14)
    ends = {"AAA": [90.0, 181.5], "BBB": [90.5, 181.5], "CCC": [91.0, 183.0], "DDD": [95.0]}
    rows = [(2020, "Example", "R", d, n, at + datetime.timedelta(seconds=s)) for d, laps in ends.items() for n, s in enumerate(laps, 1)]
    laps = spark.createDataFrame(rows, "year long, event string, session string, Driver string, lap_number long, lap_end timestamp_ntz")
    found = {(r.Driver, r.lap_number): (r.position, r.gap_to_leader, r.gap_ahead, r.places_gained) for r in R.race_running_order(laps).collect()}
    assert found["AAA", 2] == (1, 0.0, None, 0) and found["BBB", 2] == (1, 0.0, None, 1)
    assert found["CCC", 2] == (3, 1.5, 1.5, 0) and found["DDD", 1] == (4, 5.0, 4.0, None)
