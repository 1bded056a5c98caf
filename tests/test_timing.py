"""Timing-data jobs: SQL checks, brute-force quantile rank checks, partition pruning."""

import math
import re

import pytest
from pyspark.sql import functions as F

from pitwall.plans import timing as T
from pitwall.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck
from tests.test_plans import plan_text

CASES = [
    (T.session_laps_job, T.SESSION_LAPS_SQL),
    (T.fastest_laps_job, T.FASTEST_LAPS_SQL),
    (T.fastest_lap_telemetry_job, T.FASTEST_LAP_TELEMETRY_SQL),
    (T.lap_telemetry_summary_job, T.LAP_TELEMETRY_SUMMARY_SQL),
    (T.lap_segment_speed_job, T.LAP_SEGMENT_SPEED_SQL),
    (T.late_telemetry_job, T.LATE_TELEMETRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _rank_ok(values, q, got):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_speed_quantiles_within_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    got = T.approx_speed_quantiles_job(spark, root).toPandas()
    vals = duck(root, """SELECT year, event, session, Driver, list(Speed ORDER BY Speed) AS v
        FROM (SELECT DISTINCT * FROM telemetry) WHERE isfinite(Speed) GROUP BY ALL""")
    by_key = {(r.year, r.event, r.session, r.Driver): list(r.v) for r in vals.itertuples()}
    assert len(got) == len(by_key)
    for r in got.itertuples():
        v = by_key[(r.year, r.event, r.session, r.Driver)]
        assert r.n == len(v)
        assert r.p50 <= r.p90 <= r.p99
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, q, x)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lap_time_quantiles_within_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    got = T.approx_lap_time_quantiles_job(spark, root).toPandas()
    vals = duck(root, """SELECT year, event, session, list(lap_time ORDER BY lap_time) AS v
        FROM (SELECT DISTINCT * FROM laps) WHERE lap_time IS NOT NULL GROUP BY ALL""")
    by_key = {(r.year, r.event, r.session): list(r.v) for r in vals.itertuples()}
    assert len(got) == len(by_key)
    for r in got.itertuples():
        v = by_key[(r.year, r.event, r.session)]
        assert r.n == len(v) and r.fastest == v[0]
        assert r.fastest <= r.p10 <= r.p25 <= r.p50 <= r.p75
        for q, x in ((0.1, r.p10), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(v, q, x)


def test_session_read_prunes_partitions(spark, sf001):
    import contextlib
    import io

    first = duck(sf001, "SELECT year, event, session FROM laps ORDER BY ALL LIMIT 1").iloc[0]
    triple = (int(first.year), first.event, first.session)
    df = T.session_laps_job(spark, sf001, [triple])
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    assert "PartitionFilters: [" in buf.getvalue()
    want = duck(sf001, f"SELECT count(*) AS n FROM (SELECT DISTINCT * FROM laps WHERE year = {triple[0]} "
                f"AND event = '{triple[1]}' AND session = '{triple[2]}')").n[0]
    assert df.count() == want > 0


def test_stored_telemetry_sessions_read_back(spark, sf001, tmp_path):
    from pitwall.sources.tables import read_table

    tel = read_table(spark, sf001, "telemetry")
    first = tel.select("year", "event", "session").orderBy("year", "event", "session").first()
    path = str(tmp_path / "telemetry")
    T.store_sessions(tel, "telemetry", path)
    got = T.read_sessions(spark, path, "telemetry", [tuple(first)])
    want = tel.where((tel.year == first.year) & (tel.event == first.event) & (tel.session == first.session)).dropDuplicates()
    assert got.columns == tel.columns
    assert got.count() == want.count() > 0


# Made up for the tests: laps of one driver, some without a name of event or session.
LAPS = [(2023, event, session, "VER", lap) for event in ("Monaco", None) for session in ("Q", "R", None, "") for lap in (1, 2, None)]


def _laps(spark, rows):
    start = F.lit("2023-05-28 15:00:00").cast("timestamp_ntz")
    laps = spark.createDataFrame(rows, "year long, event string, session string, Driver string, lap_number long")
    return laps.select(*[F.col(f.name) if f.name in laps.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["laps"]]).withColumn("lap_start", start)


def test_stored_sessions_keep_rows_without_names(spark, tmp_path):
    laps = _laps(spark, LAPS)
    T.store_session_laps(laps.union(laps), str(tmp_path / "laps"))
    stored = spark.read.schema(SCHEMAS["laps"]).parquet(str(tmp_path / "laps"))
    got = stored.select("year", "event", "session", "Driver", "lap_number").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((y, e, s or None, d, n)) for y, e, s, d, n in LAPS)
    assert stored.where("lap_start = timestamp_ntz'2023-05-28 15:00:00' AND compound IS NULL").count() == len(LAPS)


def test_sessions_are_shuffled_and_sorted_once(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(T, "write_table", lambda df, path, partition_by: written.append(df))
    T.store_session_laps(_laps(spark, LAPS), str(tmp_path / "laps"))
    text = plan_text(written[0].sortWithinPartitions("year", "event", "session"))
    assert len(re.findall(r"\(\d+\) Exchange\b", text)) == len(re.findall(r"\(\d+\) Sort\b", text)) == 1
    assert not any(written[0].schema[name].nullable for name in ("event", "session"))


def _telemetry(spark, samples):
    """One driver's samples, one a second, each delivered half a second later; every tenth is delivered twice."""
    t = F.timestamp_add("SECOND", F.col("id").cast("int"), F.lit("2023-03-05 15:00:00").cast("timestamp_ntz"))
    rows = spark.range(samples).select(
        "id", F.lit(2023).cast("long").alias("year"), F.lit("Grand Prix").alias("event"), F.concat(F.lit("S"), F.col("id") % 40).alias("session"),
        F.lit("VER").alias("Driver"), t.alias("t"), F.timestamp_add("MICROSECOND", F.lit(500_000), t).alias("received_at"), F.lit(200.0).alias("Speed"),
    )
    return rows.union(rows.where("id % 10 = 0")).drop("id")


def _largest_share(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_delay_tasks_stay_small_on_large_telemetry(spark, monkeypatch):
    monkeypatch.setattr(T, "SAMPLES_PER_TASK", 50)
    telemetry = _telemetry(spark, 4000)
    assert _largest_share(T.telemetry_once(telemetry, ["received_at"], T.DRIVER_KEY)) <= 500
    rows = T.late_telemetry(telemetry).collect()
    assert len(rows) == 40
    assert {(r.samples, r.late_samples, r.max_delay_seconds, r.out_of_order) for r in rows} == {(100, 0, 0.5, 0)}


def test_samples_of_laps_spread_with_the_telemetry(spark, monkeypatch):
    monkeypatch.setattr(T, "SAMPLES_PER_TASK", 50)
    samples = T.telemetry_by_minute(_telemetry(spark, 4000), ["Speed"])
    assert samples.count() == 4000
    assert _largest_share(samples) <= 200
