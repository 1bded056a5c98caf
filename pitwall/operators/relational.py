"""Joins and grouped aggregations of the results star schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import display_name


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Equi-join on key columns; other clashing names get the given suffixes.

    Rows whose keys are NULL never match.
    """
    on = list(on)
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), on=on, how=how)


def pit_stop_summary(pit_stops: DataFrame, by=("raceId", "driverId"), carry=()) -> DataFrame:
    """Per (raceId, driverId): stop count, total and longest stationary time.

    Repeated deliveries count once. Stops are hash-partitioned once on ``by``
    (by default race and driver, which spreads one driver's stops over their
    races), and the de-duplication, the aggregation and a later join on the
    keys all reuse that partitioning. ``carry`` names
    columns determined by the race (such as its season) that are kept as
    extra grouping keys, so ``by`` may include them.
    """
    from pitwall.sources.tables import once

    return (
        once(pit_stops, "pit_stops", ["milliseconds", *carry], by=list(by))
        .groupBy("raceId", "driverId", *carry)
        .agg(
            F.count("stop").alias("pit_stop_count"),
            F.coalesce(F.sum("milliseconds"), F.lit(0)).cast("long").alias("total_pit_time"),
            F.max("milliseconds").alias("longest_stop"),
        )
    )


def attach_names(df: DataFrame, drivers: DataFrame, id_col: str = "driverId", name_col: str = "name") -> DataFrame:
    """Left-join the driver display name, falling back to 'ID: <driverId>'."""
    names = drivers.select(
        F.col("driverId").alias("_did"), F.col("forename").alias("_fn"), F.col("surname").alias("_sn")
    ).dropDuplicates(["_did"])
    out = df.join(names, df[id_col] == names["_did"], "left")
    return out.withColumn(name_col, display_name("_fn", "_sn", df[id_col])).drop("_did", "_fn", "_sn")


def latest_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """One-row table with the largest year among races that have a result."""
    raced = races.select("raceId", "year").join(results.select("raceId").distinct(), "raceId", "left_semi")
    return raced.agg(F.max("year").alias("latest_year"))


def active_drivers(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Drivers with a result in the latest season of the history, and their entries there.

    When no result joins a race, every known driver is active with 0 entries.
    """
    latest = latest_season(results, races).first()["latest_year"]
    refs = drivers.select("driverId", "driverRef").dropDuplicates(["driverId"])
    if latest is None:
        return refs.select("driverId", "driverRef", F.lit(0).cast("long").alias("entries"))
    season = races.where(F.col("year") == latest).select("raceId")
    # Only the latest season's results are compared for repeated deliveries.
    entered = results.join(season, "raceId", "left_semi").dropDuplicates()
    counted = entered.groupBy("driverId").agg(F.count(F.lit(1)).alias("entries"))
    return counted.join(refs, "driverId", "left").select("driverId", "driverRef", "entries")


def expand_scenarios(drivers: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Pair every driver with every scenario, so whole fields are scored in one plan.

    The product is the point of the operator; Spark chooses by size whether to
    give every task a copy of one side.
    """
    return drivers.crossJoin(scenarios)


def distinct_values(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Distinct combinations of the given columns."""
    return df.select(*cols).distinct()


def sort_rows(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    """Sort by keys; missing values go last in either direction."""
    asc = [ascending] * len(keys) if isinstance(ascending, bool) else list(ascending)
    order = [F.col(k).asc_nulls_last() if a else F.col(k).desc_nulls_last() for k, a in zip(keys, asc)]
    return df.orderBy(*order)


def top_k(df: DataFrame, keys: Sequence[str], k: int, ascending: Sequence[bool] | bool = True) -> DataFrame:
    """The first k rows in key order; Spark keeps at most k rows per task while sorting."""
    return sort_rows(df, keys, ascending).limit(k)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
