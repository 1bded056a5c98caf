"""Streaming jobs: final tables equal SQL over the whole table, and a restart
over newly landed files neither loses nor double-counts rows."""

import pytest
from pyspark.sql import functions as F

from pitwall.sources.tables import read_table
from pitwall.streaming import jobs as J
from tests.oracle import assert_same, rows, same_row

CASES = [
    (J.stream_lap_board_job, J.STREAM_LAP_BOARD_SQL),
    (J.stream_telemetry_minute_job, J.STREAM_TELEMETRY_MINUTE_SQL),
    (J.stream_rain_onset_job, J.STREAM_RAIN_ONSET_SQL),
    (J.stream_feed_upsert_job, J.STREAM_FEED_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_restart_resumes_without_loss_or_double_count(spark, odd, tmp_path):
    laps = read_table(spark, odd, "laps").withColumn("_part", F.abs(F.hash("Driver", "lap_number")) % 3)
    landing = str(tmp_path / "landing")
    work = str(tmp_path / "work")
    parts = [laps.where(F.col("_part") == i).drop("_part") for i in range(3)]
    _land(parts[0], landing, "a")
    _land(parts[1], landing, "b")
    first = J.run_aggregate(spark, f"{landing}/*", "laps", J.lap_board, J.DRIVER_KEY, J.LAP_BOARD_COLUMNS, work).count()
    assert first > 0
    # A redelivered file and a new file land before the restart.
    _land(parts[1], landing, "b_again")
    _land(parts[2], landing, "c")
    got = J.run_aggregate(spark, f"{landing}/*", "laps", J.lap_board, J.DRIVER_KEY, J.LAP_BOARD_COLUMNS, work)
    want = J.lap_board(read_table(spark, odd, "laps"))
    cols = J.LAP_BOARD_COLUMNS
    g, w = rows(got.toPandas(), cols), rows(want.toPandas(), cols)
    assert len(g) == len(w) and all(same_row(a, b) for a, b in zip(g, w))


def test_feed_upsert_replaces_superseded_fetch(spark, tmp_path):
    # Made-up responses for the test: one url fetched twice, plus a truncated body.
    body1 = '{"MRData": {"RaceTable": {"Races": [{"season": "2099", "round": "1", "Results": [{"position": "1", "positionText": "1", "points": "25", "Driver": {"driverId": "a"}}]}]}}}'
    body2 = body1.replace('"driverId": "a"', '"driverId": "b"')
    import datetime as dt

    spark.createDataFrame(
        [(1, "u", dt.datetime(2099, 1, 1), body1), (3, "v", dt.datetime(2099, 1, 1), '{"MRData": {')],
        "doc_id long, url string, fetched_at timestamp_ntz, body string",
    ).write.parquet(str(tmp_path / "in" / "one"))
    work = str(tmp_path / "work")
    r1 = J.run_feed_upsert(spark, str(tmp_path / "in" / "*"), work).collect()
    assert [(r.doc_id, r.Driver_driverId) for r in r1] == [(1, "a")]
    spark.createDataFrame([(2, "u", dt.datetime(2099, 1, 2), body2)], "doc_id long, url string, fetched_at timestamp_ntz, body string") \
        .write.parquet(str(tmp_path / "in" / "two"))
    r2 = J.run_feed_upsert(spark, str(tmp_path / "in" / "*"), work).collect()
    assert [(r.doc_id, r.Driver_driverId) for r in r2] == [(2, "b")]
    q = spark.read.parquet(f"{work}/quarantine").collect()
    assert [(r.doc_id, r.reason) for r in q] == [(3, "invalid_json")]
