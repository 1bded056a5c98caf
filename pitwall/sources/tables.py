"""Typed scans of the racing star schema and its timing tables.

Every table is read with a fixed schema (never inferred), so a job sees the
same column names and types whatever the files contain, and a scan of two
columns reads two columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec: str) -> StructType:
    """Build a StructType from 'name type, name type, ...'."""
    types = {
        "long": LongType(),
        "string": StringType(),
        "double": DoubleType(),
        "boolean": BooleanType(),
        "date": DateType(),
        "timestamp": TimestampNTZType(),
    }
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "circuits": _schema(
        "circuitId long, circuitRef string, name string, location string, country string, "
        "lat double, lng double, alt long, url string"
    ),
    "constructors": _schema(
        "constructorId long, constructorRef string, name string, nationality string, url string"
    ),
    "finish_status": _schema("statusId long, status string"),
    "drivers": _schema(
        "driverId long, driverRef string, number long, code string, forename string, "
        "surname string, dob date, nationality string, url string"
    ),
    "races": _schema(
        "raceId long, series_id long, year long, round long, circuitId long, name string, "
        "date date, time string, url string"
    ),
    "race_results": _schema(
        "resultId long, raceId long, driverId long, constructorId long, number long, grid long, "
        "position long, positionText string, positionOrder long, points double, laps long, "
        "time string, milliseconds long, fastestLap long, rank long, fastestLapTime string, "
        "fastestLapSpeed string, statusId long"
    ),
    "pit_stops": _schema(
        "raceId long, driverId long, stop long, lap long, time string, duration string, "
        "milliseconds long"
    ),
    "weather": _schema(
        "Year long, RoundNumber long, event string, session string, Time string, AirTemp double, "
        "Humidity double, Pressure double, Rainfall boolean, TrackTemp double, "
        "WindDirection long, WindSpeed double"
    ),
    "laps": _schema(
        "year long, event string, session string, Driver string, DriverNumber string, "
        "lap_number long, lap_start timestamp, lap_end timestamp, lap_time double, stint long, "
        "compound string, tyre_life double, is_personal_best boolean, received_at timestamp"
    ),
    "telemetry": _schema(
        "year long, event string, session string, Driver string, t timestamp, "
        "received_at timestamp, Speed double, RPM long, nGear long, Throttle double, "
        "Brake boolean, DRS long"
    ),
    "race_feeds": _schema("doc_id long, url string, fetched_at timestamp, body string"),
    "entry_pages": _schema("page_id long, url string, fetched_at timestamp, html string"),
}

# Keys of the fact tables whose equal rows are copies of one delivery: a
# repeated delivery can be dropped by key after projecting the needed columns.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "race_results": ("resultId",),
    "pit_stops": ("raceId", "driverId", "stop"),
    "weather": ("Year", "event", "session", "Time"),
    "laps": ("year", "event", "session", "Driver", "lap_number"),
    "telemetry": ("year", "event", "session", "Driver", "t"),
}

# The results star schema: tables a results job cannot run without, and
# tables it uses when present.
REQUIRED_TABLES = ("circuits", "constructors", "drivers", "races", "race_results", "pit_stops")
OPTIONAL_TABLES = ("weather", "finish_status")


class MissingTablesError(FileNotFoundError):
    """Raised when required input tables are absent; names all of them."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__("missing required tables: " + ", ".join(self.missing))


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a dataset root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the dataset with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = cond() if cond else None
    return code == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def once(df: DataFrame, table: str, cols=None, by=None, partitions: int | None = None, ordered: bool = False) -> DataFrame:
    """Rows of a fact table with repeated deliveries counted once.

    Projects ``cols`` first (keeping the copy key), so the scan and the
    shuffle carry only the needed columns. ``by`` names the key the next
    step groups, windows or joins on: rows are hash-partitioned on it once,
    and since copies agree on it, the de-duplication and the next step both
    run on that single shuffle.
    """
    key = list(COPY_KEYS[table])
    if cols is not None:
        df = df.select(*dict.fromkeys([*key, *(by or []), *cols]))
    if by:
        # Copies agree on every column, so adding ``by`` to the key changes
        # nothing but lets the de-duplication reuse the partitioning.
        dealt = df.repartition(partitions, *by) if partitions else df.repartition(*by)
        key = list(dict.fromkeys([*by, *key]))
        if ordered:
            # The first of several structs is found by sorting on the key as given here; dropDuplicates may hash, or reorder the key.
            rest = [c for c in df.columns if c not in key]
            first = dealt.groupBy(*key).agg(F.first(F.struct(*rest)).alias("_row"))
            return first.select(*[c if c in key else F.col(f"_row.{c}") for c in df.columns])
        return dealt.dropDuplicates(key)
    return df.dropDuplicates(key)


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Read several tables of a dataset with their fixed schemas."""
    return {n: read_table(spark, root, n) for n in names}


def try_read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Read a table, or return None when its files do not exist."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as err:
        if _is_missing_path(err):
            return None
        raise


def load_tables(
    spark: SparkSession,
    root: str,
    required: Iterable[str] = REQUIRED_TABLES,
    optional: Iterable[str] = OPTIONAL_TABLES,
) -> dict[str, DataFrame]:
    """Read the named tables with fixed schemas.

    Every missing required table is collected first, so the error names all
    of them at once. Absent optional tables are left out of the result.
    """
    tables: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in required:
        df = try_read_table(spark, root, name)
        if df is None:
            missing.append(name)
        else:
            tables[name] = df
    if missing:
        raise MissingTablesError(missing)
    for name in optional:
        df = try_read_table(spark, root, name)
        if df is not None:
            tables[name] = df
    return tables


def scan_first_available(spark: SparkSession, paths: Iterable[str]) -> tuple[str, DataFrame]:
    """Read the first stored Parquet dataset that exists, in the given order.

    Only a missing path moves on to the next candidate; any other read error
    is raised. Returns the chosen path and its DataFrame.
    """
    tried = []
    for path in paths:
        try:
            return path, spark.read.parquet(path)
        except AnalysisException as err:
            if not _is_missing_path(err):
                raise
            tried.append(path)
    raise FileNotFoundError("none of the stage outputs exists: " + ", ".join(tried))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Store a table, replacing a previous run's output at the same path."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def store_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Later stages then read the stored copy rather than recomputing the
    lineage, and a rerun overwrites the earlier output.
    """
    write_table(df, path)
    return spark.read.parquet(path)
