"""Ingest jobs: load and store the typed star schema, validate raw results,
and turn stored API responses and season pages into tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import parse_double, wet_flag
from pitwall.operators.cleaning import MissingColumnsError, coerce_types, conform_schema
from pitwall.sources import feeds, pages
from pitwall.sources.tables import (
    OPTIONAL_TABLES,
    REQUIRED_TABLES,
    SCHEMAS,
    MissingTablesError,
    read_table,
    read_tables,
    try_read_table,
    write_table,
)
from pitwall.store import output_path

STAR_TABLES = (*REQUIRED_TABLES, *OPTIONAL_TABLES)


def load_race_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Read the star schema with fixed schemas, store every table as Parquet under
    ``out`` and return (table_name, row_count, distinct_rows) per stored table.

    All missing required tables are named in one error, before anything is
    written. A rerun overwrites the stored tables.
    """
    found: dict[str, DataFrame] = {}
    missing = []
    for name in STAR_TABLES:
        df = try_read_table(spark, root, name)
        if df is None:
            if name in REQUIRED_TABLES:
                missing.append(name)
        else:
            found[name] = df
    if missing:
        raise MissingTablesError(missing)
    counts = []
    for name, df in found.items():
        path = f"{out}/{name}"
        write_table(df, path)
        stored = spark.read.schema(SCHEMAS[name]).parquet(path)
        # Group equal rows: the group sizes add up to the rows, the groups are the distinct rows.
        groups = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("_n"))
        counts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ))
    return reduce(DataFrame.unionByName, counts)


def load_race_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Load, check and store the typed star schema of a dataset."""
    return load_race_tables(spark, root, output_path(spark, root, "tables"))


LOAD_RACE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows"
    for t in STAR_TABLES
)


# --------------------------------------------------------------------------
# Validated results with a quarantine
# --------------------------------------------------------------------------

RESULT_COLUMNS = [f.name for f in SCHEMAS["race_results"].fields]

# Checks applied to raw results, in the order their reasons are listed.
_DIMENSION_CHECKS = [
    ("raceId", "races", "unknown_race"),
    ("driverId", "drivers", "unknown_driver"),
    ("constructorId", "constructors", "unknown_constructor"),
    ("statusId", "finish_status", "unknown_status"),
]


def validate_results(t: dict[str, DataFrame]) -> DataFrame:
    """Raw results once per delivery, each with the list of reasons it is bad (empty when good)."""
    res = t["race_results"].dropDuplicates()
    conflicts = res.groupBy("resultId").agg(F.count(F.lit(1)).alias("_versions")).where(F.col("_versions") > 1)
    flagged = res.join(conflicts.select("resultId", F.lit(True).alias("_conflict")), "resultId", "left")
    for col, table, _ in _DIMENSION_CHECKS:
        keys = t[table].select(F.col(col).alias(f"_k_{col}")).distinct().withColumn(f"_ok_{col}", F.lit(True))
        flagged = flagged.join(keys, flagged[col] == keys[f"_k_{col}"], "left").drop(f"_k_{col}")
    reasons = [F.when(F.col("_conflict"), F.lit("conflicting"))]
    reasons += [F.when(F.col(f"_ok_{c}").isNull(), F.lit(r)) for c, _, r in _DIMENSION_CHECKS]
    reasons += [
        F.when(F.col("positionOrder") < 1, F.lit("bad_position_order")),
        F.when(F.col("laps") < 0, F.lit("negative_laps")),
    ]
    return flagged.withColumn("reasons", F.filter(F.array(*reasons), lambda x: x.isNotNull())).select(*RESULT_COLUMNS, "reasons")


def clean_results(validated: DataFrame) -> DataFrame:
    """Good rows with every results column; fastestLapSpeed parsed to double."""
    good = validated.where(F.size("reasons") == 0)
    return good.withColumn("fastestLapSpeed", parse_double("fastestLapSpeed")).select(*RESULT_COLUMNS)


def quarantine(validated: DataFrame) -> DataFrame:
    """Bad rows with the reasons they were set aside."""
    return validated.where(F.size("reasons") > 0)


def clean_race_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw results, store the clean table and the quarantine, return the clean table."""
    t = read_tables(spark, root, ["race_results", "races", "drivers", "constructors", "finish_status"])
    validated = validate_results(t)
    q_path = output_path(spark, root, "race_results_quarantine")
    c_path = output_path(spark, root, "race_results_clean")
    write_table(quarantine(validated), q_path)
    write_table(clean_results(validated), c_path)
    return spark.read.parquet(c_path)


CLEAN_RACE_RESULTS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM race_results),
c AS (SELECT resultId FROM r GROUP BY resultId HAVING count(*) > 1)
SELECT resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder,
  points, laps, time, milliseconds, fastestLap, rank, fastestLapTime,
  CASE WHEN regexp_matches(trim(fastestLapSpeed), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
       THEN trim(fastestLapSpeed)::DOUBLE END AS fastestLapSpeed,
  statusId
FROM r
WHERE resultId NOT IN (SELECT resultId FROM c)
  AND raceId IN (SELECT raceId FROM races) AND driverId IN (SELECT driverId FROM drivers)
  AND constructorId IN (SELECT constructorId FROM constructors) AND statusId IN (SELECT statusId FROM finish_status)
  AND positionOrder >= 1 AND laps >= 0
"""


# --------------------------------------------------------------------------
# Stored API responses and season pages
# --------------------------------------------------------------------------

def parse_race_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per race of the latest valid stored response per request url.

    Responses that cannot be used are stored in the dataset's
    ``race_feeds_quarantine`` with their reason.
    """
    responses = read_table(spark, root, "race_feeds")
    write_table(feeds.invalid_documents(responses), output_path(spark, root, "race_feeds_quarantine"))
    return feeds.parse_race_feeds(responses)


def feed_results_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per race result of the latest valid stored response per url."""
    return feeds.feed_results(read_table(spark, root, "race_feeds")).select(*feeds.FEED_RESULT_COLUMNS)


def invalid_feed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored responses that are not valid JSON or lack the races list."""
    return feeds.invalid_documents(read_table(spark, root, "race_feeds"))


def entry_table_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the season entry table of every stored page."""
    return pages.entry_table_cells(read_table(spark, root, "entry_pages"))


def season_entry_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Drivers and teams listed on every stored season page."""
    return pages.season_entry_list(read_table(spark, root, "entry_pages"))


PARSE_RACE_FEEDS_SQL = feeds.PARSE_RACE_FEEDS_SQL
FEED_RESULTS_SQL = feeds.FEED_RESULTS_SQL
INVALID_FEED_DOCUMENTS_SQL = feeds.INVALID_FEED_DOCUMENTS_SQL


# --------------------------------------------------------------------------
# Entry files under different column names
# --------------------------------------------------------------------------

#: Standard names of entry columns, and the other names that files give them.
ENTRY_SYNONYMS = {
    "raceId": ["race_id"], "rainfall": ["Precipitation"], "temperature": ["Temp", "AirTemp"], "is_wet": ["IsRain", "WetRace"],
}
#: Types of the conformed entries, and what a column holds that a file lacks. A wet
#: flag that is missing follows from the rainfall.
ENTRY_TYPES = {
    "resultId": "bigint", "raceId": "bigint", "grid": "bigint", "positionOrder": "bigint", "rainfall": "double", "temperature": "double",
    "is_wet": "int", "pit_stop_count": "bigint",
}
ENTRY_DEFAULTS = {"rainfall": 0.0, "temperature": 20.0, "pit_stop_count": 0}
ENTRY_REQUIRED = ("resultId", "raceId", "grid", "positionOrder")


def conform_entries(entries: DataFrame) -> DataFrame:
    """Entries with the standard column names, types and defaults.

    Columns that are there keep their values, NULL included. Missing required
    columns are all named in one error.
    """
    named = conform_schema(entries, ENTRY_SYNONYMS, ENTRY_DEFAULTS, ENTRY_REQUIRED)
    if "is_wet" not in named.columns:
        named = named.withColumn("is_wet", wet_flag("rainfall"))
    return coerce_types(named, ENTRY_TYPES).select(*ENTRY_TYPES)


def read_entry_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """One table from entry files (or folders of files) that name their columns differently.

    The order of the files and of their columns does not matter. If files lack
    required columns, one error names them all.
    """
    tables, faults = [], []
    for path in paths:
        try:
            tables.append(conform_entries(spark.read.parquet(path)))
        except MissingColumnsError as err:
            faults.append(f"{path}: {err}")
    if faults:
        raise MissingColumnsError("; ".join(faults))
    return reduce(DataFrame.unionByName, tables)
