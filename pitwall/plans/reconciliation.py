"""Stored race results checked against the results API.

Every stored result is matched with the API's result for the same place in the
same race. The matches are stored once; the summary per race, and the list of
differing fields are read from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import parse_double
from pitwall.operators.reconcile import DIFFERENT, EQUAL, ONLY_LEFT, ONLY_RIGHT, match_rows
from pitwall.sources import feeds
from pitwall.sources.tables import once, read_tables, store_and_read, write_table
from pitwall.store import output_path

MATCH_KEYS = ["raceId", "place"]
COMPARED_TEXT = ["driver", "constructor", "positionText"]
COMPARED_NUMBERS = ["points", "grid", "laps"]


def stored_side(t: dict[str, DataFrame]) -> DataFrame:
    """Stored results of known races, with the text refs of driver and team."""
    res = once(t["race_results"], "race_results", ["raceId", "driverId", "constructorId", "positionOrder", "positionText", *COMPARED_NUMBERS])
    return (
        res.join(t["races"].select("raceId"), "raceId", "left_semi")
        .join(t["drivers"].select("driverId", F.col("driverRef").alias("driver")), "driverId", "left")
        .join(t["constructors"].select("constructorId", F.col("constructorRef").alias("constructor")), "constructorId", "left")
        .select("raceId", F.col("positionOrder").cast("double").alias("place"), *COMPARED_TEXT, *[F.col(c).cast("double").alias(c) for c in COMPARED_NUMBERS])
    )


def _by_season_and_name(races: DataFrame) -> DataFrame:
    return races.select("raceId", F.col("year").cast("double").alias("_year"), F.col("name").alias("raceName"))


def feed_side(results: DataFrame, races: DataFrame) -> DataFrame:
    """API results of the races that the calendar knows by season and name."""
    return (
        results.withColumn("_year", parse_double("season")).join(_by_season_and_name(races), ["_year", "raceName"])
        .select(
            "raceId", parse_double("position").alias("place"), F.col("Driver_driverId").alias("driver"),
            F.col("Constructor_constructorId").alias("constructor"), "positionText", *[parse_double(c).alias(c) for c in COMPARED_NUMBERS],
        )
    )


def unknown_feed_races(feed_races: DataFrame, races: DataFrame) -> DataFrame:
    """Races of the API that the calendar does not have under their season and name."""
    known = _by_season_and_name(races)
    return feed_races.withColumn("_year", parse_double("season")).join(known, ["_year", "raceName"], "left_anti").drop("_year")


def reconciliation(matches: DataFrame) -> DataFrame:
    """Per race: results on each side, and how many agree, differ or have no counterpart."""
    def n(*states: str):
        return F.count_if(F.col("state").isin(*states))

    return matches.groupBy("raceId").agg(
        n(EQUAL, DIFFERENT, ONLY_LEFT).alias("stored"), n(EQUAL, DIFFERENT, ONLY_RIGHT).alias("in_feed"), n(EQUAL).alias("equal"),
        n(DIFFERENT).alias("different"), n(ONLY_LEFT).alias("only_stored"), n(ONLY_RIGHT).alias("only_feed"),
    )


def feed_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare the stored results with the results API, race by race.

    Also stores ``feed_differences`` (every differing field with its stored and
    its API value) and ``feed_races_unknown`` (API races missing from the calendar).
    """
    t = read_tables(spark, root, ["race_feeds", "race_results", "races", "drivers", "constructors"])
    matched = match_rows(stored_side(t), feed_side(feeds.feed_results(t["race_feeds"]), t["races"]), MATCH_KEYS, [*COMPARED_TEXT, *COMPARED_NUMBERS])
    matches = store_and_read(spark, matched, output_path(spark, root, "feed_matches"))
    differences = matches.select("raceId", "place", F.inline("differences")).withColumnsRenamed({"left": "stored", "right": "feed"})
    write_table(differences, output_path(spark, root, "feed_differences"))
    write_table(unknown_feed_races(feeds.parse_race_feeds(t["race_feeds"]), t["races"]), output_path(spark, root, "feed_races_unknown"))
    return reconciliation(matches)


FEED_RECONCILIATION_SQL = f"""
WITH f AS (SELECT ra.raceId, x.position::DOUBLE AS place, x.Driver_driverId AS driver, x.Constructor_constructorId AS constructor,
  x.positionText, x.points::DOUBLE AS points, x.grid::DOUBLE AS grid, x.laps::DOUBLE AS laps
  FROM ({feeds.FEED_RESULTS_SQL}) x JOIN races ra ON ra.year = x.season::DOUBLE AND ra.name = x.raceName),
s AS (SELECT r.raceId, r.positionOrder::DOUBLE AS place, d.driverRef AS driver, c.constructorRef AS constructor,
  r.positionText, r.points, r.grid::DOUBLE AS grid, r.laps::DOUBLE AS laps
  FROM (SELECT DISTINCT * FROM race_results) r JOIN races USING (raceId) LEFT JOIN drivers d USING (driverId)
  LEFT JOIN constructors c USING (constructorId)),
fn AS (SELECT *, row_number() OVER (PARTITION BY raceId, place ORDER BY driver, constructor, positionText, points, grid, laps) AS n FROM f),
sn AS (SELECT *, row_number() OVER (PARTITION BY raceId, place ORDER BY driver, constructor, positionText, points, grid, laps) AS n FROM s),
m AS (SELECT coalesce(sn.raceId, fn.raceId) AS raceId, sn.raceId IS NOT NULL AS a, fn.raceId IS NOT NULL AS b,
  sn.driver IS NOT DISTINCT FROM fn.driver AND sn.constructor IS NOT DISTINCT FROM fn.constructor
  AND sn.positionText IS NOT DISTINCT FROM fn.positionText AND sn.points IS NOT DISTINCT FROM fn.points
  AND sn.grid IS NOT DISTINCT FROM fn.grid AND sn.laps IS NOT DISTINCT FROM fn.laps AS same
  FROM sn FULL JOIN fn ON sn.raceId = fn.raceId AND sn.place = fn.place AND sn.n = fn.n)
SELECT raceId, count(*) FILTER (WHERE a) AS stored, count(*) FILTER (WHERE b) AS in_feed,
  count(*) FILTER (WHERE a AND b AND same) AS equal, count(*) FILTER (WHERE a AND b AND NOT same) AS different,
  count(*) FILTER (WHERE NOT b) AS only_stored, count(*) FILTER (WHERE NOT a) AS only_feed
FROM m GROUP BY raceId
"""
