"""Structured Streaming jobs over timing, weather and API-response files.

Each job reads a table's files as they land (file source, oldest first),
drops repeated deliveries with keyed de-duplication state, and keeps its
aggregate in Spark's state store. Late rows are never dropped, so no
watermark bounds the state: it holds one entry per key and group.

Every micro-batch of changed groups is written under its own batch number
in a changelog folder. A retried batch rewrites the same folder, and the
checkpoint records which batches are done, so a restart neither loses nor
double-counts rows. The current table is the latest changelog row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.columns import nan_to_null, parse_duration_seconds
from pitwall.sources import feeds
from pitwall.sources.tables import COPY_KEYS, SCHEMAS
from pitwall.store import new_run_dir

DRIVER_KEY = ["year", "event", "session", "Driver"]


#: Files that a micro-batch takes at most, unless a job is told otherwise.
FILES_PER_BATCH = 1000


def table_files(root: str, table: str) -> str:
    """A dataset's table as a stream source: one Parquet file or a folder of them.

    A file source takes a single file only by a pattern, so the path is one.
    """
    return f"{root}/{table}.parque[t]"


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream a table's Parquet files from ``folder`` in arrival order with its fixed schema."""
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _changelog_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch: a retried batch overwrites only its own output.
        batch.write.mode("overwrite").parquet(f"{sink}/_batch={batch_id}")

    return write


def run_to_changelog(agg: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an aggregating stream in update mode into a batch-numbered changelog."""
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_table(spark: SparkSession, sink: str, key: Sequence[str], schema_cols: Sequence[str]) -> DataFrame:
    """The latest changelog row of every key."""
    log = spark.read.parquet(sink)
    values = [c for c in schema_cols if c not in key]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


# --------------------------------------------------------------------------
# Live lap board
# --------------------------------------------------------------------------

LAP_BOARD_COLUMNS = [*DRIVER_KEY, "laps", "last_lap", "best_lap_time", "best_lap_number"]


def lap_board(laps: DataFrame) -> DataFrame:
    """Streaming per-driver board: laps done, last lap, best lap time and its lap."""
    once = laps.dropDuplicates(list(COPY_KEYS["laps"]))
    timed = F.when(nan_to_null("lap_time").isNotNull(), F.struct(nan_to_null("lap_time").alias("t"), F.col("lap_number").alias("n")))
    g = once.groupBy(*DRIVER_KEY).agg(
        F.count(F.lit(1)).alias("laps"), F.max("lap_number").alias("last_lap"), F.min(timed).alias("_best")
    )
    return g.select(*DRIVER_KEY, "laps", "last_lap", F.col("_best.t").alias("best_lap_time"), F.col("_best.n").alias("best_lap_number"))


# --------------------------------------------------------------------------
# Per-minute telemetry
# --------------------------------------------------------------------------

TELEMETRY_MINUTE_COLUMNS = [*DRIVER_KEY, "minute", "samples", "max_speed", "mean_speed", "mean_throttle", "brake_share"]


def telemetry_minutes(telemetry: DataFrame) -> DataFrame:
    """Streaming per-driver, per-minute car statistics by sample time."""
    once = telemetry.dropDuplicates(list(COPY_KEYS["telemetry"]))
    speed = nan_to_null("Speed")
    g = once.groupBy(*DRIVER_KEY, F.window("t", "1 minute").alias("_w")).agg(
        F.count(F.lit(1)).alias("samples"), F.max(speed).alias("max_speed"), F.avg(speed).alias("mean_speed"),
        F.avg("Throttle").alias("mean_throttle"), F.avg(F.col("Brake").cast("double")).alias("brake_share"),
    )
    return g.select(*DRIVER_KEY, F.col("_w.start").alias("minute"), "samples", "max_speed", "mean_speed", "mean_throttle", "brake_share")


# --------------------------------------------------------------------------
# Rain onset
# --------------------------------------------------------------------------

RAIN_COLUMNS = ["Year", "event", "session", "first_rain_seconds", "last_rain_seconds", "rain_samples", "samples"]


def rain_onset(weather: DataFrame) -> DataFrame:
    """Streaming per-session first and last rainy sample time and rainy sample count."""
    once = weather.dropDuplicates(list(COPY_KEYS["weather"]))
    secs = parse_duration_seconds("Time")
    rainy = F.col("Rainfall")
    return once.groupBy("Year", "event", "session").agg(
        F.min(F.when(rainy, secs)).alias("first_rain_seconds"),
        F.max(F.when(rainy, secs)).alias("last_rain_seconds"),
        F.count_if(rainy).alias("rain_samples"),
        F.count(F.lit(1)).alias("samples"),
    )


# --------------------------------------------------------------------------
# Upserting API responses
# --------------------------------------------------------------------------

def feed_upsert_writer(sink: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch step: set invalid responses aside and record each url's latest
    valid fetch of the batch under the batch number."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the parsed batch; parse it once.
        v = feeds.with_validity(batch.select("doc_id", "url", "fetched_at", "body")).persist()
        try:
            v.where(F.col("reason").isNotNull()).select("doc_id", "url", "fetched_at", "reason") \
                .write.mode("overwrite").parquet(f"{quarantine}/_batch={batch_id}")
            good = v.where(F.col("reason").isNull())
            latest = good.groupBy("url").agg(F.max(F.struct("fetched_at", "doc_id", "body")).alias("_k"))
            latest.select("url", "_k.fetched_at", "_k.doc_id", "_k.body").write.mode("overwrite").parquet(f"{sink}/_batch={batch_id}")
        finally:
            v.unpersist()

    return write


FEED_UPSERT_COLUMNS = ["url", "round", "position", "doc_id", "fetched_at", "season", "positionText", "Driver_driverId", "points"]


def feed_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current results: rows of the latest valid fetch of every url; superseded fetches are gone."""
    log = spark.read.parquet(sink)
    latest = log.groupBy("url").agg(F.max(F.struct("fetched_at", "doc_id", "body")).alias("_k"))
    docs = latest.select(F.col("_k.doc_id").alias("doc_id"), "url", F.col("_k.fetched_at").alias("fetched_at"), F.col("_k.body").alias("body"))
    rows = feeds.feed_results(docs)
    return rows.select(*FEED_UPSERT_COLUMNS)


# --------------------------------------------------------------------------
# Running a stream over a dataset folder
# --------------------------------------------------------------------------

def run_aggregate(spark: SparkSession, folder: str, table: str, build, key, columns, work: str,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run one of the aggregating streams to the end of the available files and
    return the current table. ``work`` holds the checkpoint and the changelog;
    rerunning with the same ``work`` resumes where the last run stopped."""
    src = table_stream(spark, folder, table, files_per_batch)
    q = run_to_changelog(build(src), f"{work}/changelog", f"{work}/checkpoint")
    q.awaitTermination()
    return current_table(spark, f"{work}/changelog", key, columns)


def run_feed_upsert(spark: SparkSession, folder: str, work: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the response stream into the upserted results table; return its current rows."""
    src = table_stream(spark, folder, "race_feeds", files_per_batch)
    q = (
        src.writeStream.foreachBatch(feed_upsert_writer(f"{work}/changelog", f"{work}/quarantine"))
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return feed_table(spark, f"{work}/changelog")


def stream_lap_board_job(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Lap board kept by a stream over the dataset's laps."""
    return run_aggregate(spark, table_files(root, "laps"), "laps", lap_board, DRIVER_KEY, LAP_BOARD_COLUMNS,
                         new_run_dir(spark, root, "stream_lap_board"), files_per_batch)


def stream_telemetry_minute_job(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per-minute car statistics kept by a stream over the dataset's telemetry."""
    return run_aggregate(spark, table_files(root, "telemetry"), "telemetry", telemetry_minutes, [*DRIVER_KEY, "minute"], TELEMETRY_MINUTE_COLUMNS,
                         new_run_dir(spark, root, "stream_telemetry_minute"), files_per_batch)


def stream_rain_onset_job(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rain onset per session kept by a stream over the dataset's weather samples."""
    table = run_aggregate(spark, table_files(root, "weather"), "weather", rain_onset, ["Year", "event", "session"], RAIN_COLUMNS,
                          new_run_dir(spark, root, "stream_rain_onset"), files_per_batch)
    return table.where(F.col("rain_samples") > 0)


def stream_feed_upsert_job(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Results table kept current by a stream over the dataset's API responses."""
    return run_feed_upsert(spark, table_files(root, "race_feeds"), new_run_dir(spark, root, "stream_feed_upsert"), files_per_batch)


STREAM_LAP_BOARD_SQL = """
WITH l AS (SELECT DISTINCT * FROM laps),
b AS (SELECT year, event, session, Driver, lap_time, lap_number,
  row_number() OVER (PARTITION BY year, event, session, Driver ORDER BY lap_time, lap_number) AS rn
  FROM l WHERE lap_time IS NOT NULL)
SELECT g.year, g.event, g.session, g.Driver, g.laps, g.last_lap, b.lap_time AS best_lap_time, b.lap_number AS best_lap_number
FROM (SELECT year, event, session, Driver, count(DISTINCT lap_number)::BIGINT AS laps, max(lap_number) AS last_lap
  FROM l GROUP BY ALL) g
LEFT JOIN b ON b.rn = 1 AND b.year = g.year AND b.event = g.event AND b.session = g.session AND b.Driver = g.Driver
"""

STREAM_TELEMETRY_MINUTE_SQL = """
SELECT year, event, session, Driver, date_trunc('minute', t) AS minute, count(*)::BIGINT AS samples,
  max(CASE WHEN isfinite(Speed) THEN Speed END) AS max_speed, avg(CASE WHEN isfinite(Speed) THEN Speed END) AS mean_speed,
  avg(Throttle) AS mean_throttle, avg(CASE WHEN Brake THEN 1.0 ELSE 0.0 END) AS brake_share
FROM (SELECT DISTINCT * FROM telemetry) GROUP BY ALL
"""

STREAM_RAIN_ONSET_SQL = r"""
WITH w AS (SELECT *, CASE WHEN regexp_matches(Time, '^\s*(-?\d+) days? (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)\s*$') THEN
    regexp_extract(Time, '^\s*(-?\d+) days? (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)\s*$', 1)::DOUBLE * 86400
    + regexp_extract(Time, '^\s*(-?\d+) days? (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)\s*$', 2)::DOUBLE * 3600
    + regexp_extract(Time, '^\s*(-?\d+) days? (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)\s*$', 3)::DOUBLE * 60
    + regexp_extract(Time, '^\s*(-?\d+) days? (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)\s*$', 4)::DOUBLE END AS s
  FROM (SELECT DISTINCT * FROM weather))
SELECT Year, event, session, min(s) FILTER (WHERE Rainfall) AS first_rain_seconds,
  max(s) FILTER (WHERE Rainfall) AS last_rain_seconds, count(*) FILTER (WHERE Rainfall)::BIGINT AS rain_samples,
  count(*)::BIGINT AS samples
FROM w GROUP BY ALL HAVING count(*) FILTER (WHERE Rainfall) > 0
"""

STREAM_FEED_UPSERT_SQL = feeds._RESULTS_CTE + """
SELECT url, round, res->>'$.position' AS position, doc_id, fetched_at, season,
  res->>'$.positionText' AS positionText, res->>'$.Driver.driverId' AS Driver_driverId, res->>'$.points' AS points
FROM x
"""
