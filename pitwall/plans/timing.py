"""Timing-data jobs: stored session laps, fastest laps, lap telemetry, delivery
delay and approximate quantiles.

Telemetry is the largest table and one driver can hold a large share of it.
Per-session aggregations combine map-side, and the lap/sample interval join
adds a minute bucket to its key, so a driver's samples meet only the laps
that overlap their minute instead of every lap of the session.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null
from pitwall.sources.tables import SCHEMAS, once, read_table, write_table
from pitwall.store import materialize, output_path

SESSION_KEY = ["year", "event", "session"]
DRIVER_KEY = ["year", "event", "session", "Driver"]
#: Laps that may be sent to every task: some 50 MB.
BROADCAST_LAPS = 200_000
#: Telemetry samples that one task puts in order: some 200 MB of memory.
SAMPLES_PER_TASK = 500_000


def minute_index(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 of a zone-free timestamp (no time-zone shifts)."""
    return F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6


# --------------------------------------------------------------------------
# Stored session laps
# --------------------------------------------------------------------------

# Partition columns of the session tables: season, event and session type.
SESSION_PARTITIONS = {
    "laps": ["year", "event", "session"],
    "telemetry": ["year", "event", "session"],
    "weather": ["Year", "event", "session"],
}


def store_sessions(df: DataFrame, table: str, path: str) -> None:
    """Store a session table once per delivery, partitioned by season, event and session.

    Rows are shuffled and sorted once, by session, for both the de-duplication and
    the write. Spark stores missing and empty names in the same folder and reads
    both back as NULL; it sorts again before the write if a name could be NULL.
    So missing names are written as empty ones, and still count as different.
    """
    keys = SESSION_PARTITIONS[table]
    names = ["event", "session"]
    named = df.withColumns({"_missing": F.struct(*[F.isnull(c) for c in names])} | {c: F.coalesce(c, F.lit("")) for c in names})
    write_table(once(named, table, by=[*keys, "_missing"], ordered=True).drop("_missing"), path, partition_by=keys)


def read_sessions(spark: SparkSession, path: str, table: str, sessions: Iterable[tuple[int, str, str]]) -> DataFrame:
    """Read the rows of the requested (season, event, session) triples of a stored
    session table. The filter is on partition columns only, so Spark lists and
    reads only the requested partition folders."""
    year, event, session = SESSION_PARTITIONS[table]
    cond = None
    for y, e, ss in sessions:
        c = (F.col(year) == F.lit(y)) & (F.col(event) == F.lit(e)) & (F.col(session) == F.lit(ss))
        cond = c if cond is None else cond | c
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    cols = [f.name for f in SCHEMAS[table].fields]
    if cond is None:
        return df.limit(0).select(*cols)
    return df.where(cond).select(*cols)


def store_session_laps(laps: DataFrame, path: str) -> None:
    """Store laps once per delivery, partitioned by year, event and session."""
    store_sessions(laps, "laps", path)


def read_session_laps(spark: SparkSession, path: str, sessions: Iterable[tuple[int, str, str]]) -> DataFrame:
    """Read the laps of the requested (year, event, session) triples."""
    return read_sessions(spark, path, "laps", sessions)


def session_laps_job(spark: SparkSession, root: str, sessions: Sequence[tuple[int, str, str]] | None = None) -> DataFrame:
    """Store laps partitioned by session and return the laps of the requested sessions.

    By default every session of the alphabetically first event of 2023.
    """
    laps = read_table(spark, root, "laps")
    path = output_path(spark, root, "session_laps")
    store_session_laps(laps, path)
    if sessions is None:
        stored = spark.read.schema(SCHEMAS["laps"]).parquet(path)
        first = stored.where(F.col("year") == 2023).agg(F.min("event")).first()[0]
        if first is None:
            sessions = []
        else:
            rows = stored.where((F.col("year") == 2023) & (F.col("event") == first)).select("session").distinct().collect()
            sessions = [(2023, first, r["session"]) for r in rows]
    return read_session_laps(spark, path, sessions)


SESSION_LAPS_SQL = """
SELECT DISTINCT * FROM laps
WHERE year = 2023 AND event = (SELECT min(event) FROM laps WHERE year = 2023)
"""


# --------------------------------------------------------------------------
# Fastest laps
# --------------------------------------------------------------------------

FASTEST_LAP_COLUMNS = ["lap_number", "lap_time", "lap_start", "lap_end", "compound"]


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Each driver's fastest personal-best lap per session (ties to the lower lap number)."""
    cand = once(laps, "laps", ["lap_time", "lap_start", "lap_end", "compound", "is_personal_best"]).where(
        F.col("is_personal_best") & nan_to_null("lap_time").isNotNull()
    )
    best = cand.groupBy(*DRIVER_KEY).agg(
        F.min_by(F.struct(*FASTEST_LAP_COLUMNS), F.struct("lap_time", "lap_number")).alias("_b")
    )
    return best.select(*DRIVER_KEY, *[F.col(f"_b.{c}").alias(c) for c in FASTEST_LAP_COLUMNS])


def fastest_laps_job(spark: SparkSession, root: str) -> DataFrame:
    """Fastest personal-best lap of every driver in every session."""
    return fastest_laps(read_table(spark, root, "laps"))


FASTEST_LAPS_SQL = """
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM laps) WHERE is_personal_best AND lap_time IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY year, event, session, Driver ORDER BY lap_time, lap_number) AS rn FROM c)
SELECT year, event, session, Driver, lap_number, lap_time, lap_start, lap_end, compound FROM r WHERE rn = 1
"""


# --------------------------------------------------------------------------
# Samples within laps
# --------------------------------------------------------------------------

def samples_in_laps(samples: DataFrame, laps: DataFrame, keys: Sequence[str] = DRIVER_KEY) -> DataFrame:
    """Join each sample to the lap of the same keys whose [lap_start, lap_end) holds its t.

    Both sides get a minute index; a lap is listed under every minute it
    overlaps. The equi-join on (keys, minute) keeps each match local to one
    minute of one driver, and the range predicate then picks the exact lap.
    """
    lap_min = laps.withColumn(
        "_m", F.explode(F.sequence(minute_index(F.col("lap_start")), minute_index(F.col("lap_end"))))
    )
    pts = samples if "_m" in samples.columns else samples.withColumn("_m", minute_index(F.col("t")))
    on = [*keys, "_m"]
    joined = pts.join(lap_min, on)
    return joined.where((F.col("t") >= F.col("lap_start")) & (F.col("t") < F.col("lap_end"))).drop("_m")


def telemetry_once(telemetry: DataFrame, cols, by: Sequence[str]) -> DataFrame:
    """Telemetry once per delivery, clustered by ``by``.

    A task's memory grows with its share of the samples, so tables too large for
    the session's number of shuffle partitions are dealt out over more of them.
    """
    needed = math.ceil(telemetry.count() / SAMPLES_PER_TASK)
    usual = int(telemetry.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return once(telemetry, "telemetry", cols, by=by, partitions=needed if needed > usual else None)


def telemetry_by_minute(telemetry: DataFrame, cols) -> DataFrame:
    """Telemetry once per delivery with its minute index, clustered by
    (driver, session, minute): the de-duplication and the join to laps share
    one shuffle, and a driver's samples spread over their minutes."""
    with_minute = telemetry.withColumn("_m", minute_index(F.col("t")))
    return telemetry_once(with_minute, cols, by=[*DRIVER_KEY, "_m"])


def fastest_lap_telemetry(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Telemetry samples within each driver's fastest lap of every session.

    Up to BROADCAST_LAPS fastest laps go to every task, which drop all other
    samples where they are read. With more laps the samples are shuffled to them.
    """
    best = materialize(fastest_laps(laps).select(*DRIVER_KEY, "lap_number", "lap_start", "lap_end"))
    cols = ["Speed", "Throttle", "Brake", "nGear"]
    if best.count() <= BROADCAST_LAPS:
        samples = once(samples_in_laps(telemetry.select(*DRIVER_KEY, "t", *cols), F.broadcast(best)), "telemetry")
    else:
        samples = samples_in_laps(telemetry_by_minute(telemetry, cols), best)
    return samples.select(*DRIVER_KEY, "lap_number", "t", *cols)


def fastest_lap_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """Speed, throttle, brake and gear samples of every fastest lap."""
    return fastest_lap_telemetry(read_table(spark, root, "laps"), read_table(spark, root, "telemetry"))


FASTEST_LAP_TELEMETRY_SQL = f"""
WITH b AS ({FASTEST_LAPS_SQL}), s AS (SELECT DISTINCT * FROM telemetry)
SELECT s.year, s.event, s.session, s.Driver, b.lap_number, s.t, s.Speed, s.Throttle, s.Brake, s.nGear
FROM s JOIN b ON s.year = b.year AND s.event = b.event AND s.session = b.session AND s.Driver = b.Driver
  AND s.t >= b.lap_start AND s.t < b.lap_end
"""


def lap_telemetry_summary(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per lap: samples, top and mean speed (NaN ignored), mean throttle and braking share."""
    lp = once(laps, "laps", ["lap_start", "lap_end"])
    tel = telemetry_by_minute(telemetry, ["Speed", "Throttle", "Brake"])
    j = samples_in_laps(tel, lp)
    speed = nan_to_null("Speed")
    return j.groupBy(*DRIVER_KEY, "lap_number").agg(
        F.count(F.lit(1)).alias("samples"),
        F.max(speed).alias("max_speed"),
        F.avg(speed).alias("mean_speed"),
        F.avg("Throttle").alias("mean_throttle"),
        (F.count_if(F.col("Brake")) / F.count(F.lit(1))).alias("brake_share"),
    )


def lap_telemetry_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry summary of every lap with samples."""
    return lap_telemetry_summary(read_table(spark, root, "laps"), read_table(spark, root, "telemetry"))


LAP_TELEMETRY_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM laps), s AS (SELECT DISTINCT * FROM telemetry)
SELECT l.year, l.event, l.session, l.Driver, l.lap_number, count(*)::BIGINT AS samples,
  max(CASE WHEN isfinite(s.Speed) THEN s.Speed END) AS max_speed,
  avg(CASE WHEN isfinite(s.Speed) THEN s.Speed END) AS mean_speed,
  avg(s.Throttle) AS mean_throttle, count(*) FILTER (WHERE s.Brake) / count(*) AS brake_share
FROM s JOIN l ON s.year = l.year AND s.event = l.event AND s.session = l.session AND s.Driver = l.Driver
  AND s.t >= l.lap_start AND s.t < l.lap_end
GROUP BY l.year, l.event, l.session, l.Driver, l.lap_number
"""


# --------------------------------------------------------------------------
# Speed along the lap
# --------------------------------------------------------------------------

LAP_SEGMENTS = 10


def lap_segment_speed(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Each driver's speed in every tenth of the lap's time, over a session's laps,
    and how much the session's fastest driver there is faster."""
    lp = once(laps, "laps", ["lap_start", "lap_end"])
    samples = samples_in_laps(telemetry_by_minute(telemetry, ["Speed"]), lp).where(nan_to_null("Speed").isNotNull())

    def micros(start: str, end: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))

    segment = F.floor(LAP_SEGMENTS * micros("lap_start", "t") / micros("lap_start", "lap_end")).cast("int")
    driver = samples.groupBy(*DRIVER_KEY, segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("samples"), F.countDistinct("lap_number").alias("laps"), F.avg("Speed").alias("mean_speed"), F.min("Speed").alias("min_speed")
    )
    fastest = F.max("mean_speed").over(Window.partitionBy(*SESSION_KEY, "segment"))
    return driver.withColumn("speed_deficit", fastest - F.col("mean_speed"))


def lap_segment_speed_job(spark: SparkSession, root: str) -> DataFrame:
    """Where on the lap each driver loses speed."""
    return lap_segment_speed(read_table(spark, root, "laps"), read_table(spark, root, "telemetry"))


LAP_SEGMENT_SPEED_SQL = """
WITH l AS (SELECT DISTINCT * FROM laps), s AS (SELECT * FROM (SELECT DISTINCT * FROM telemetry) WHERE isfinite(Speed)),
g AS (SELECT s.year, s.event, s.session, s.Driver,
  (10 * (epoch_us(s.t) - epoch_us(l.lap_start)) // (epoch_us(l.lap_end) - epoch_us(l.lap_start)))::INTEGER AS segment,
  count(*) AS samples, count(DISTINCT l.lap_number) AS laps, avg(s.Speed) AS mean_speed, min(s.Speed) AS min_speed
  FROM s JOIN l ON s.year = l.year AND s.event = l.event AND s.session = l.session AND s.Driver = l.Driver
    AND s.t >= l.lap_start AND s.t < l.lap_end GROUP BY ALL)
SELECT *, max(mean_speed) OVER (PARTITION BY year, event, session, segment) - mean_speed AS speed_deficit FROM g
"""


# --------------------------------------------------------------------------
# Delivery delay
# --------------------------------------------------------------------------

def late_telemetry(telemetry: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per session: samples, samples delivered more than a minute late, the largest
    delay, and samples delivered before an earlier-taken sample of the same driver."""
    tel = telemetry_once(telemetry, ["received_at"], by=DRIVER_KEY)
    delay = seconds_between(F.col("t"), F.col("received_at"))
    earlier = Window.partitionBy(*DRIVER_KEY).orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    tel = tel.withColumns({"_delay": delay, "_prev_max": F.max("received_at").over(earlier)})
    return tel.groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("_delay") > late_after_seconds, F.lit(1))).alias("late_samples"),
        F.max("_delay").alias("max_delay_seconds"),
        F.count(F.when(F.col("received_at") < F.col("_prev_max"), F.lit(1))).alias("out_of_order"),
    )


def late_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivery delay of telemetry per session."""
    return late_telemetry(read_table(spark, root, "telemetry"))


LATE_TELEMETRY_SQL = """
WITH s AS (SELECT *, epoch_us(received_at) - epoch_us(t) AS d,
  max(received_at) OVER (PARTITION BY year, event, session, Driver ORDER BY t
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM (SELECT DISTINCT * FROM telemetry))
SELECT year, event, session, count(*)::BIGINT AS samples,
  count(*) FILTER (WHERE d > 60000000)::BIGINT AS late_samples, max(d) / 1e6 AS max_delay_seconds,
  count(*) FILTER (WHERE received_at < pm)::BIGINT AS out_of_order
FROM s GROUP BY year, event, session
"""


# --------------------------------------------------------------------------
# Approximate quantiles
# --------------------------------------------------------------------------

# Sketch accuracy: rank error at most n / QUANTILE_ACCURACY, well inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_speed_quantiles(telemetry: DataFrame) -> DataFrame:
    """Per driver and session: exact sample count and sketch-based speed quantiles.

    The quantile sketch merges map-side, so a driver with a large share of the
    samples adds only a sketch per task to the shuffle.
    """
    tel = once(telemetry, "telemetry", ["Speed"]).where(nan_to_null("Speed").isNotNull())
    q = F.percentile_approx("Speed", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = tel.groupBy(*DRIVER_KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(*DRIVER_KEY, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_speed_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate speed quantiles per driver and session."""
    return approx_speed_quantiles(read_table(spark, root, "telemetry"))


def approx_lap_time_quantiles(laps: DataFrame) -> DataFrame:
    """Per session: timed laps, exact fastest and sketch-based lap-time quantiles."""
    lp = once(laps, "laps", ["lap_time"]).where(nan_to_null("lap_time").isNotNull())
    q = F.percentile_approx("lap_time", [0.1, 0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    g = lp.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("n"), F.min("lap_time").alias("fastest"), q.alias("_q"))
    return g.select(
        *SESSION_KEY, "n", "fastest",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p10", "p25", "p50", "p75"])],
    )


def approx_lap_time_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate lap-time distribution per session."""
    return approx_lap_time_quantiles(read_table(spark, root, "laps"))
