"""Season tables: standings (final and after every round), teammates, the grid's
influence, and stint pace from timing laps.

Standings are ranked within each (series, season); a season's field is
bounded, so each ranking window is small and runs per season in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null, quali_race_delta, quali_race_delta_norm, win_flag
from pitwall.sources.tables import once, read_tables


def standings(results: DataFrame, races: DataFrame, who: str) -> DataFrame:
    """Season points, wins, podiums and entries per ``who`` (driverId or
    constructorId), ranked by points, then wins, then id within each
    (series_id, year)."""
    r = once(results, "race_results", [who, "raceId", "positionOrder", "points"]).join(
        races.select("raceId", "series_id", "year"), "raceId"
    )
    g = r.groupBy("series_id", "year", who).agg(
        F.sum("points").alias("points"),
        F.count(F.when(F.col("positionOrder") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("positionOrder") <= 3, 1)).alias("podiums"),
        F.count(F.lit(1)).alias("entries"),
    )
    order = Window.partitionBy("series_id", "year").orderBy(F.col("points").desc(), F.col("wins").desc(), F.col(who).asc())
    return g.withColumn("standing", F.row_number().over(order).cast("int")).select(
        "series_id", "year", who, "points", "wins", "podiums", "entries", "standing"
    )


def driver_standings_job(spark: SparkSession, root: str) -> DataFrame:
    """Final driver standings of every season of every series."""
    t = read_tables(spark, root, ["race_results", "races"])
    return standings(t["race_results"], t["races"], "driverId")


def constructor_standings_job(spark: SparkSession, root: str) -> DataFrame:
    """Final team standings of every season of every series."""
    t = read_tables(spark, root, ["race_results", "races"])
    return standings(t["race_results"], t["races"], "constructorId")


def _standings_sql(who: str) -> str:
    return f"""
WITH r AS (SELECT r.{who}, r.positionOrder, r.points, ra.series_id, ra.year
  FROM (SELECT DISTINCT * FROM race_results) r JOIN races ra ON ra.raceId = r.raceId),
g AS (SELECT series_id, year, {who}, sum(points) AS points,
  count(*) FILTER (WHERE positionOrder = 1)::BIGINT AS wins,
  count(*) FILTER (WHERE positionOrder <= 3)::BIGINT AS podiums, count(*)::BIGINT AS entries
  FROM r GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY series_id, year ORDER BY points DESC, wins DESC, {who}))::INTEGER AS standing
FROM g
"""


DRIVER_STANDINGS_SQL = _standings_sql("driverId")
CONSTRUCTOR_STANDINGS_SQL = _standings_sql("constructorId")


# --------------------------------------------------------------------------
# Standings after every round
# --------------------------------------------------------------------------

SEASON = ["series_id", "year"]


def standings_after_rounds(results: DataFrame, races: DataFrame) -> DataFrame:
    """The championship table of every season after each of its races.

    A driver is in the table from their first race of the season on; who misses
    a round keeps their totals. Drivers with equal points (to two decimals) and
    wins share a standing.
    """
    res = once(results, "race_results", ["raceId", "driverId", "positionOrder", "points"])
    calendar = races.select("raceId", *SEASON, "round")
    place = F.col("positionOrder")
    scored = res.groupBy("raceId", "driverId").agg(
        F.sum("points").alias("round_points"), F.count_if(place == 1).alias("_wins"), F.count_if(place <= 3).alias("_podiums"),
        F.count(F.lit(1)).alias("_entries"),
    ).join(calendar, "raceId")
    held = calendar.join(res.select("raceId"), "raceId", "left_semi")
    entered = scored.groupBy(*SEASON, "driverId").agg(F.min("round").alias("_first"))
    # One row per driver and remaining race of the season, as the table has.
    table = held.join(entered, SEASON).where(F.col("round") >= F.col("_first"))
    table = table.join(scored.drop(*SEASON, "round"), ["raceId", "driverId"], "left").fillna(0, ["round_points", "_wins", "_podiums", "_entries"])
    so_far = Window.partitionBy(*SEASON, "driverId").orderBy("round", "raceId").rowsBetween(Window.unboundedPreceding, 0)
    totals = table.select(
        *SEASON, "round", "raceId", "driverId", "round_points", F.sum("round_points").over(so_far).alias("points"),
        *[F.sum(f"_{c}").over(so_far).alias(c) for c in ("wins", "podiums", "entries")],
    )
    order = Window.partitionBy("raceId").orderBy(F.round("points", 2).desc(), F.col("wins").desc())
    return totals.withColumn("standing", F.rank().over(order))


def standings_after_round_job(spark: SparkSession, root: str) -> DataFrame:
    """Driver standings after every round of every season."""
    t = read_tables(spark, root, ["race_results", "races"])
    return standings_after_rounds(t["race_results"], t["races"])


STANDINGS_AFTER_ROUND_SQL = """
WITH r AS (SELECT r.*, ra.series_id, ra.year, ra.round FROM (SELECT DISTINCT * FROM race_results) r JOIN races ra USING (raceId)),
h AS (SELECT DISTINCT series_id, year, round, raceId FROM r), d AS (SELECT DISTINCT series_id, year, driverId FROM r),
t AS (SELECT h.series_id, h.year, h.round, h.raceId, d.driverId,
  coalesce(sum(r.points) FILTER (WHERE r.raceId = h.raceId), 0) AS round_points, sum(r.points) AS points,
  count(*) FILTER (WHERE r.positionOrder = 1) AS wins, count(*) FILTER (WHERE r.positionOrder <= 3) AS podiums, count(*) AS entries
  FROM h JOIN d ON d.series_id = h.series_id AND d.year = h.year
  JOIN r ON r.series_id = h.series_id AND r.year = h.year AND r.driverId = d.driverId AND r.round <= h.round GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY raceId ORDER BY round(points, 2) DESC, wins DESC))::INTEGER AS standing FROM t
"""


# --------------------------------------------------------------------------
# Teammates
# --------------------------------------------------------------------------


def teammate_comparison(results: DataFrame, races: DataFrame) -> DataFrame:
    """Who was ahead, on the grid and at the finish, for each pair of drivers of a team over a season.

    Of a driver's entries for a team in one race, the best placed counts.
    """
    res = once(results, "race_results", ["raceId", "driverId", "constructorId", "grid", "positionOrder", "points"])
    best = res.groupBy("raceId", "constructorId", "driverId").agg(F.min(F.struct("positionOrder", "resultId", "grid", "points")).alias("_e"))
    team = best.groupBy("raceId", "constructorId").agg(F.array_sort(F.collect_list(F.struct("driverId", "_e"))).alias("_team"))
    # A team enters a handful of cars, each of which meets those after it in the list.
    first = team.select("raceId", "constructorId", "_team", F.posexplode("_team").alias("_i", "a"))
    pairs = first.select("raceId", "constructorId", "a", F.explode(F.slice("_team", F.col("_i") + 2, F.size("_team"))).alias("b"))

    def ahead(x: str, y: str) -> Column:
        return F.count_if(F.col(f"{x}._e.positionOrder") < F.col(f"{y}._e.positionOrder"))

    def grid_ahead(x: str, y: str) -> Column:
        mine, other = F.col(f"{x}._e.grid"), F.col(f"{y}._e.grid")
        return F.count_if((mine < other) & (mine > 0))

    keys = [*SEASON, "constructorId", "driver_a", "driver_b"]
    named = pairs.join(races.select("raceId", *SEASON), "raceId").withColumns({"driver_a": F.col("a.driverId"), "driver_b": F.col("b.driverId")})
    return named.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("races"), ahead("a", "b").alias("a_ahead"), ahead("b", "a").alias("b_ahead"), grid_ahead("a", "b").alias("a_grid_ahead"),
        grid_ahead("b", "a").alias("b_grid_ahead"), F.sum("a._e.points").alias("a_points"), F.sum("b._e.points").alias("b_points"),
    )


def teammate_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    """Teammates compared over every season."""
    t = read_tables(spark, root, ["race_results", "races"])
    return teammate_comparison(t["race_results"], t["races"])


TEAMMATE_COMPARISON_SQL = """
WITH r AS (SELECT raceId, constructorId, driverId, positionOrder, grid, points FROM (SELECT DISTINCT * FROM race_results)
  QUALIFY row_number() OVER (PARTITION BY raceId, constructorId, driverId ORDER BY positionOrder, resultId) = 1)
SELECT ra.series_id, ra.year, a.constructorId, a.driverId AS driver_a, b.driverId AS driver_b, count(*) AS races,
  count(*) FILTER (WHERE a.positionOrder < b.positionOrder) AS a_ahead, count(*) FILTER (WHERE b.positionOrder < a.positionOrder) AS b_ahead,
  count(*) FILTER (WHERE a.grid < b.grid AND a.grid > 0) AS a_grid_ahead, count(*) FILTER (WHERE b.grid < a.grid AND b.grid > 0) AS b_grid_ahead,
  sum(a.points) AS a_points, sum(b.points) AS b_points
FROM r a JOIN r b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId JOIN races ra ON ra.raceId = a.raceId
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Influence of the grid
# --------------------------------------------------------------------------


def grid_influence(results: DataFrame, races: DataFrame) -> DataFrame:
    """How much the starting slot decides the result at each circuit; entries without a slot are left out."""
    res = once(results.where(F.col("grid") != 0), "race_results", ["raceId", "grid", "positionOrder"])
    entries = res.join(races.select("raceId", "circuitId"), "raceId")
    x, y = F.col("grid").cast("double"), F.col("positionOrder").cast("double")
    spread = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return entries.groupBy("circuitId").agg(
        F.countDistinct("raceId").alias("races"), F.count(F.lit(1)).alias("entries"),
        F.avg(F.when(F.col("grid") == 1, win_flag("positionOrder"))).alias("pole_win_share"),
        F.avg(F.abs(quali_race_delta("grid", "positionOrder"))).alias("mean_places_changed"),
        F.avg(quali_race_delta_norm("grid", "positionOrder")).alias("mean_relative_places_lost"),
        F.when(spread > 0, F.regr_sxy(y, x) / spread).alias("grid_correlation"),
    )


def grid_influence_job(spark: SparkSession, root: str) -> DataFrame:
    """Influence of the starting grid at every circuit."""
    t = read_tables(spark, root, ["race_results", "races"])
    return grid_influence(t["race_results"], t["races"])


GRID_INFLUENCE_SQL = """
SELECT ra.circuitId, count(DISTINCT r.raceId) AS races, count(*) AS entries,
  avg((r.positionOrder = 1)::INTEGER) FILTER (WHERE r.grid = 1) AS pole_win_share, avg(abs(r.positionOrder - r.grid)) AS mean_places_changed,
  avg((r.positionOrder - r.grid) / r.grid) AS mean_relative_places_lost,
  CASE WHEN var_pop(r.grid) > 0 AND var_pop(r.positionOrder) > 0 THEN corr(r.grid, r.positionOrder) END AS grid_correlation
FROM (SELECT DISTINCT * FROM race_results WHERE grid <> 0) r JOIN races ra ON ra.raceId = r.raceId GROUP BY ra.circuitId
"""


def stint_pace(laps: DataFrame) -> DataFrame:
    """Per stint of a driver in a session: timed laps, mean and best lap time and
    tyre degradation (seconds per lap of tyre life, least squares; NULL when the
    tyre life does not vary)."""
    lp = once(laps, "laps", ["stint", "compound", "lap_time", "tyre_life"]).where(nan_to_null("lap_time").isNotNull())
    return lp.groupBy("year", "event", "session", "Driver", "stint", "compound").agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("lap_time").alias("mean_lap_time"),
        F.min("lap_time").alias("best_lap_time"),
        F.regr_slope("lap_time", nan_to_null("tyre_life")).alias("degradation"),
    )


def stint_pace_job(spark: SparkSession, root: str) -> DataFrame:
    """Pace and tyre degradation of every stint."""
    return stint_pace(read_tables(spark, root, ["laps"])["laps"])


STINT_PACE_SQL = """
SELECT year, event, session, Driver, stint, compound, count(*)::BIGINT AS laps, avg(lap_time) AS mean_lap_time,
  min(lap_time) AS best_lap_time,
  CASE WHEN var_pop(tyre_life) FILTER (WHERE tyre_life IS NOT NULL) > 0 THEN regr_slope(lap_time, tyre_life) END AS degradation
FROM (SELECT DISTINCT * FROM laps) WHERE lap_time IS NOT NULL
GROUP BY ALL
"""
