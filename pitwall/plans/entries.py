"""Race-entry tables: the joined star schema and the features derived from it.

Each builder takes a dict of input DataFrames (named as the tables) and
returns a lazy plan. The ``*_job`` functions read a dataset root, run the
builder and, where the table feeds later jobs, store it.

Entries of one driver or team are always ordered by (date, raceId, resultId),
a total order, so window results never depend on arrival order. Year filters
are applied to ``races`` before any join or window, so they reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import columns as C
from pitwall.operators import windows as W
from pitwall.operators.cleaning import column_stats
from pitwall.operators.relational import pit_stop_summary
from pitwall.sources.tables import once, read_tables, scan_first_available, store_and_read, write_table
from pitwall.store import new_run_dir, output_path

ENTRY_ORDER = ["date", "raceId", "resultId"]
RESULT_COLS = ["resultId", "raceId", "driverId", "constructorId", "grid", "positionOrder", "points", "laps"]


# --------------------------------------------------------------------------
# Race-level weather
# --------------------------------------------------------------------------

def race_weather(weather: DataFrame) -> DataFrame:
    """One row per (Year, event): samples, mean air and track temperature, rain flag and share."""
    w = once(weather, "weather", ["RoundNumber", "AirTemp", "TrackTemp", "Rainfall"])
    rained = F.max(F.col("Rainfall").cast("int"))
    return w.groupBy("Year", "event").agg(
        F.min("RoundNumber").alias("RoundNumber"),
        F.count(F.lit(1)).alias("samples"),
        F.avg(C.nan_to_null("AirTemp")).alias("temperature"),
        F.avg(C.nan_to_null("TrackTemp")).alias("track_temperature"),
        F.when(rained == 1, F.lit(1.0)).otherwise(F.lit(0.0)).alias("rainfall"),
        (F.count_if(F.col("Rainfall")) / F.count(F.lit(1))).alias("rain_share"),
    )


def races_with_weather(races: DataFrame, weather: DataFrame | None) -> DataFrame:
    """Races with their race-level temperature and rainfall (NULL without samples)."""
    base = races.select("raceId", "series_id", "year", "round", "circuitId", "date", "name")
    if weather is None:
        return base.withColumns({"temperature": F.lit(None).cast("double"), "rainfall": F.lit(None).cast("double")})
    # Spark resolves names case-insensitively, so Year/year must not meet in one frame.
    wx = race_weather(weather).select(
        F.col("Year").alias("_wx_year"), F.col("event").alias("_wx_event"), "temperature", "rainfall"
    )
    cond = (base["year"] == wx["_wx_year"]) & (base["name"] == wx["_wx_event"])
    return base.join(wx, cond, "left").drop("_wx_year", "_wx_event")


# --------------------------------------------------------------------------
# Entry query: pre-race form and the stops made
# --------------------------------------------------------------------------

def pre_race_form_and_stops(t: dict[str, DataFrame], since: int = 2018) -> DataFrame:
    """Going into each race since ``since``: a driver's form over the previous three races
    (mean finishing order) and the pit stops they then made.

    The year filter is applied to races before the per-driver window. Results
    and pit stops are each shuffled once, by (driver, season): the window runs
    per driver season (so one driver's long history is spread over many
    tasks), and the pit totals join on the same layout.
    """
    races = t["races"].where(F.col("year") >= since).select("raceId", "year", "date")
    results = once(
        t["race_results"].select("resultId", "raceId", "driverId", "positionOrder").join(races, "raceId"),
        "race_results", ["raceId", "positionOrder", "date"], by=["driverId", "year"],
    )
    stops = t["pit_stops"].join(races.select("raceId", "year"), "raceId")
    pits = pit_stop_summary(stops, by=("driverId", "year"), carry=("year",))
    entries = results.join(pits, ["raceId", "driverId", "year"], "left")
    out = W.split_window(
        entries, ["driverId"], ENTRY_ORDER, "year",
        {"prior_form": (lambda w: F.avg("positionOrder").over(w.rowsBetween(-3, -1)), "back")},
        before=3, shuffle=False,
    )
    return out.select(
        "resultId", "raceId", "year", "driverId", "prior_form",
        F.coalesce("pit_stop_count", F.lit(0)).cast("long").alias("pit_stop_count"),
        F.coalesce("total_pit_time", F.lit(0)).cast("long").alias("total_pit_time"),
    )


PIT_STOP_SUMMARY_SQL = """
SELECT raceId, driverId, count(stop)::BIGINT AS pit_stop_count,
       coalesce(sum(milliseconds), 0)::BIGINT AS total_pit_time,
       max(milliseconds)::BIGINT AS longest_stop
FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId
"""

PRE_RACE_FORM_AND_STOPS_SQL = f"""
WITH e AS (
  SELECT r.resultId, r.raceId, ra.year, ra.date, r.driverId, r.positionOrder
  FROM (SELECT DISTINCT * FROM race_results) r JOIN races ra ON r.raceId = ra.raceId
  WHERE ra.year >= 2018),
p AS ({PIT_STOP_SUMMARY_SQL})
SELECT e.resultId, e.raceId, e.year, e.driverId,
  avg(e.positionOrder) OVER (PARTITION BY e.driverId ORDER BY e.date, e.raceId, e.resultId
                             ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prior_form,
  coalesce(p.pit_stop_count, 0)::BIGINT AS pit_stop_count,
  coalesce(p.total_pit_time, 0)::BIGINT AS total_pit_time
FROM e LEFT JOIN p ON p.raceId = e.raceId AND p.driverId = e.driverId
"""


# --------------------------------------------------------------------------
# Merged and processed entries
# --------------------------------------------------------------------------

def merged_entries(t: dict[str, DataFrame]) -> DataFrame:
    """The merged star join: one wide row per result that matches a race, driver and team."""
    res = once(t["race_results"], "race_results", RESULT_COLS + ["statusId"])
    races = t["races"].select("raceId", "year", "round", "circuitId", F.col("name").alias("raceName"), "date")
    drivers = t["drivers"].select("driverId", "driverRef", "forename", "surname")
    teams = t["constructors"].select("constructorId", F.col("name").alias("constructorName"))
    out = res.join(races, "raceId").join(drivers, "driverId").join(teams, "constructorId")
    return out.select(
        "resultId", "raceId", "year", "round", "circuitId", "raceName", "date",
        "driverId", "driverRef", "forename", "surname", "constructorId", "constructorName",
        "grid", "positionOrder", "points", "laps", "statusId",
        C.win_flag("positionOrder").alias("win"),
        C.position_gain("grid", "positionOrder").alias("position_gain"),
    )


MERGED_ENTRIES_SQL = """
SELECT r.resultId, r.raceId, ra.year, ra.round, ra.circuitId, ra.name AS raceName, ra.date,
  r.driverId, d.driverRef, d.forename, d.surname, r.constructorId, c.name AS constructorName,
  r.grid, r.positionOrder, r.points, r.laps, r.statusId,
  CASE WHEN r.positionOrder = 1 THEN 1 ELSE 0 END AS win,
  r.grid - r.positionOrder AS position_gain
FROM (SELECT DISTINCT * FROM race_results) r
JOIN races ra ON r.raceId = ra.raceId
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors c ON r.constructorId = c.constructorId
"""

PROCESSED_COLUMNS = [
    "resultId", "raceId", "year", "round", "circuitId", "date", "driverId", "constructorId",
    "grid", "positionOrder", "points", "laps", "pit_stop_count", "total_pit_time",
    "avg_pit_time", "temperature", "rainfall", "is_wet", "win", "position_gain",
]


def processed_entries(t: dict[str, DataFrame]) -> DataFrame:
    """Every result with its race, pit-stop totals and race-level weather (left joins).

    Weather is first reduced to one row per race and joined to the race
    calendar, so results meet race attributes in a single join on raceId.
    """
    # Results are clustered by (race, driver), the key of the pit totals, so
    # de-duplication and the pit join share one shuffle.
    res = once(t["race_results"], "race_results", RESULT_COLS, by=["raceId", "driverId"])
    race_info = races_with_weather(t["races"], t.get("weather"))
    pits = pit_stop_summary(t["pit_stops"]).select("raceId", "driverId", "pit_stop_count", "total_pit_time")
    out = res.join(pits, ["raceId", "driverId"], "left").join(race_info, "raceId", "left")
    stops = F.coalesce("pit_stop_count", F.lit(0)).cast("long")
    total = F.coalesce("total_pit_time", F.lit(0)).cast("long")
    out = out.withColumns({"pit_stop_count": stops, "total_pit_time": total})
    return out.select(
        "resultId", "raceId", "year", "round", "circuitId", "date", "driverId", "constructorId",
        "grid", "positionOrder", "points", "laps", "pit_stop_count", "total_pit_time",
        C.avg_pit_time("total_pit_time", "pit_stop_count").alias("avg_pit_time"),
        "temperature", "rainfall",
        C.wet_flag("rainfall").alias("is_wet"),
        C.win_flag("positionOrder").alias("win"),
        C.position_gain("grid", "positionOrder").alias("position_gain"),
    )


RACE_WEATHER_CTE = """
SELECT Year, event, min(RoundNumber) AS RoundNumber, count(*)::BIGINT AS samples,
  avg(AirTemp) AS temperature, avg(TrackTemp) AS track_temperature,
  CASE WHEN bool_or(Rainfall) THEN 1.0 ELSE 0.0 END AS rainfall,
  count(*) FILTER (WHERE Rainfall) / count(*) AS rain_share
FROM (SELECT DISTINCT * FROM weather) GROUP BY Year, event
"""

PROCESSED_CTE = f"""
SELECT r.resultId, r.raceId, ra.year, ra.round, ra.circuitId, ra.date, r.driverId, r.constructorId,
  r.grid, r.positionOrder, r.points, r.laps,
  coalesce(p.pit_stop_count, 0)::BIGINT AS pit_stop_count,
  coalesce(p.total_pit_time, 0)::BIGINT AS total_pit_time,
  CASE WHEN coalesce(p.pit_stop_count, 0) > 0 THEN p.total_pit_time / p.pit_stop_count ELSE 0.0 END AS avg_pit_time,
  w.temperature, w.rainfall,
  CASE WHEN w.rainfall > 0 THEN 1 ELSE 0 END AS is_wet,
  CASE WHEN r.positionOrder = 1 THEN 1 ELSE 0 END AS win,
  r.grid - r.positionOrder AS position_gain
FROM (SELECT DISTINCT * FROM race_results) r
LEFT JOIN races ra ON r.raceId = ra.raceId
LEFT JOIN ({PIT_STOP_SUMMARY_SQL}) p ON p.raceId = r.raceId AND p.driverId = r.driverId
LEFT JOIN ({RACE_WEATHER_CTE}) w ON w.Year = ra.year AND w.event = ra.name
"""

PROCESSED_ENTRIES_SQL = f"SELECT * FROM ({PROCESSED_CTE})"


# --------------------------------------------------------------------------
# Win-model features
# --------------------------------------------------------------------------

WIN_FEATURES = [
    "grid", "Quali_Race_Delta", "Track_Difficulty", "Weather_Impact",
    "Driver_Consistency", "Constructor_Form", "Avg_Stint_Length",
]


SEASON = "_season"


def with_season(df: DataFrame) -> DataFrame:
    """Add the chunk column of per-season windows: the race year, with entries
    of unknown races (no date, so first in entry order) in a season before all."""
    return df.withColumn(SEASON, F.coalesce(F.col("year"), F.lit(-1).cast("long")))


def win_feature_entries(processed: DataFrame, circuits: DataFrame) -> DataFrame:
    """Processed entries with the seven win-model features added.

    Rolling windows include the current race, as the win-model history does.
    Missing temperature and a one-entry consistency take exact whole-table
    medians, fitted once. The driver and team windows run per season
    (``split_window``), whose checkpointed output the median fitting and
    later stages read instead of recomputing the joins and windows.
    """
    refs = circuits.select("circuitId", "circuitRef").dropDuplicates(["circuitId"])
    e = with_season(processed.join(refs, "circuitId", "left"))
    e = W.split_window(e, ["driverId"], ENTRY_ORDER, SEASON, {
        "Driver_Consistency": (lambda w: F.stddev_samp(F.col("positionOrder").cast("double")).over(w.rowsBetween(-4, 0)), "back"),
    }, before=4)
    e = W.split_window(e, ["constructorId"], ENTRY_ORDER, SEASON, {
        "Constructor_Form": (lambda w: F.avg("points").over(w.rowsBetween(-2, 0)), "back"),
    }, before=2).drop(SEASON)
    fill = column_stats(e, ["temperature", "Driver_Consistency"], "median")
    temperature = F.coalesce(F.col("temperature"), F.lit(fill["temperature"]).cast("double"))
    e = e.withColumns({
        "Quali_Race_Delta": C.quali_race_delta("grid", "positionOrder"),
        "Avg_Stint_Length": C.stint_estimate("laps", "pit_stop_count"),
        "Track_Difficulty": C.track_difficulty("circuitRef"),
        "Weather_Impact": C.weather_impact(F.coalesce("rainfall", F.lit(0.0)), temperature, "is_wet"),
        "Driver_Consistency": F.coalesce("Driver_Consistency", F.lit(fill["Driver_Consistency"]).cast("double")),
    })
    return e


def pre_race_win_features(processed: DataFrame, circuits: DataFrame, keep=()) -> DataFrame:
    """The seven win features using only what is known before each race.

    Windows end at the previous entry: consistency is the sample deviation of
    the previous five finishing positions, team form the mean points of the
    team's previous three entries. The race's own places lost and stint
    length are unknown before it, so they are replaced by the driver's
    median over the previous five entries. Grid and track tier are kept;
    ``processed`` must hold the weather of qualifying (see
    ``with_qualifying_weather``), since the race's own is not known yet. Features without earlier entries are NULL.
    """
    refs = circuits.select("circuitId", "circuitRef").dropDuplicates(["circuitId"])
    e = with_season(processed.join(refs, "circuitId", "left")).withColumns({
        "_delta": C.quali_race_delta("grid", "positionOrder").cast("double"),
        "_stint": C.stint_estimate("laps", "pit_stop_count"),
    })
    prev5 = (-5, -1)
    e = W.split_window(e, ["driverId"], ENTRY_ORDER, SEASON, {
        "Driver_Consistency": (lambda w: F.stddev_samp(F.col("positionOrder").cast("double")).over(w.rowsBetween(*prev5)), "back"),
        "Quali_Race_Delta": (lambda w: W.frame_median(F.col("_delta"), w.rowsBetween(*prev5)), "back"),
        "Avg_Stint_Length": (lambda w: W.frame_median(F.col("_stint"), w.rowsBetween(*prev5)), "back"),
    }, before=5)
    e = W.split_window(e, ["constructorId"], ENTRY_ORDER, SEASON, {
        "Constructor_Form": (lambda w: F.avg("points").over(w.rowsBetween(-3, -1)), "back"),
    }, before=3)
    temp_median = column_stats(e, ["temperature"], "median")["temperature"]
    temperature = F.coalesce(F.col("temperature"), F.lit(temp_median).cast("double"))
    e = e.withColumns({
        "Track_Difficulty": C.track_difficulty("circuitRef"),
        "Weather_Impact": C.weather_impact(F.coalesce("rainfall", F.lit(0.0)), temperature, "is_wet"),
    })
    return e.select("resultId", *keep, *WIN_FEATURES, "win")


def with_qualifying_weather(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The same tables with only the weather that was measured before the races."""
    return t | {"weather": t["weather"].where(F.col("session") == "Q")}


def pre_race_win_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The seven win features from information available before each race."""
    t = with_qualifying_weather(_t(spark, root, *ENTRY_TABLES, "circuits"))
    return pre_race_win_features(processed_entries(t), t["circuits"])


def enhanced_features(processed: DataFrame, circuits: DataFrame) -> DataFrame:
    """The seven win-model features and the win label of every processed entry."""
    return win_feature_entries(processed, circuits).select("resultId", *WIN_FEATURES, "win")


def feature_history(t: dict[str, DataFrame]) -> DataFrame:
    """Processed entry columns together with the win-model features, one row per result."""
    return win_feature_entries(processed_entries(t), t["circuits"])


ENHANCED_CTE = f"""
WITH p AS ({PROCESSED_CTE}),
e AS (
  SELECT p.*, c.circuitRef,
    stddev_samp(p.positionOrder) OVER (PARTITION BY p.driverId ORDER BY p.date, p.raceId, p.resultId
        ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS dc,
    avg(p.points) OVER (PARTITION BY p.constructorId ORDER BY p.date, p.raceId, p.resultId
        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS Constructor_Form
  FROM p LEFT JOIN circuits c ON p.circuitId = c.circuitId)
SELECT resultId, grid, positionOrder - grid AS Quali_Race_Delta,
  (CASE WHEN circuitRef IN ('monaco', 'marina_bay', 'hungaroring') THEN 3
        WHEN circuitRef IN ('spa', 'silverstone', 'interlagos') THEN 2 ELSE 1 END)::INTEGER AS Track_Difficulty,
  0.7 * coalesce(rainfall, 0.0) + 0.3 * coalesce(temperature, (SELECT median(temperature) FROM p)) * is_wet AS Weather_Impact,
  coalesce(dc, (SELECT median(dc) FROM e)) AS Driver_Consistency,
  Constructor_Form,
  laps / (pit_stop_count + 1) AS Avg_Stint_Length,
  win
FROM e
"""

ENHANCED_WIN_FEATURES_SQL = f"SELECT * FROM ({ENHANCED_CTE})"

QUALIFYING_PROCESSED_CTE = PROCESSED_CTE.replace("FROM weather)", "FROM weather WHERE session = 'Q')")

PRE_RACE_WIN_FEATURES_SQL = f"""
WITH p AS ({QUALIFYING_PROCESSED_CTE}),
e AS (
  SELECT p.*, c.circuitRef,
    stddev_samp(p.positionOrder) OVER (PARTITION BY p.driverId ORDER BY p.date, p.raceId, p.resultId
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS Driver_Consistency,
    median((p.positionOrder - p.grid)::DOUBLE) OVER (PARTITION BY p.driverId ORDER BY p.date, p.raceId, p.resultId
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS Quali_Race_Delta,
    median(p.laps / (p.pit_stop_count + 1)) OVER (PARTITION BY p.driverId ORDER BY p.date, p.raceId, p.resultId
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS Avg_Stint_Length,
    avg(p.points) OVER (PARTITION BY p.constructorId ORDER BY p.date, p.raceId, p.resultId
        ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS Constructor_Form
  FROM p LEFT JOIN circuits c ON p.circuitId = c.circuitId)
SELECT resultId, grid, Quali_Race_Delta,
  (CASE WHEN circuitRef IN ('monaco', 'marina_bay', 'hungaroring') THEN 3
        WHEN circuitRef IN ('spa', 'silverstone', 'interlagos') THEN 2 ELSE 1 END)::INTEGER AS Track_Difficulty,
  0.7 * coalesce(rainfall, 0.0) + 0.3 * coalesce(temperature, (SELECT median(temperature) FROM p)) * is_wet AS Weather_Impact,
  Driver_Consistency, Constructor_Form, Avg_Stint_Length, win
FROM e
"""

# Enhanced features joined to processed entry columns on resultId.
FEATURE_HISTORY_CTE = f"""
SELECT p.*, e.Quali_Race_Delta, e.Track_Difficulty, e.Weather_Impact, e.Driver_Consistency,
  e.Constructor_Form, e.Avg_Stint_Length
FROM ({PROCESSED_CTE}) p JOIN ({ENHANCED_CTE}) e ON p.resultId = e.resultId
"""


# --------------------------------------------------------------------------
# Form features for finishing-position models (since 2018)
# --------------------------------------------------------------------------

def _form_entries(t: dict[str, DataFrame], since: int) -> DataFrame:
    races = t["races"].where(F.col("year") >= since)
    race_info = races_with_weather(races, t.get("weather"))
    res = once(t["race_results"], "race_results", ["raceId", "driverId", "constructorId", "grid", "positionOrder"])
    drivers = t["drivers"].select("driverId", "forename", "surname")
    teams = t["constructors"].select("constructorId", F.col("name").alias("Team"))
    circuits = t["circuits"].select("circuitId").dropDuplicates()
    e = res.join(race_info, "raceId").join(drivers, "driverId").join(teams, "constructorId").join(circuits, "circuitId", "left_semi")
    return e.withColumns({"Driver": C.full_name("forename", "surname"), "raceName": F.col("name")})


def season_progress(races: DataFrame) -> DataFrame:
    """round / the last round of the same (series_id, year) in the race calendar, per raceId."""
    last = races.groupBy("series_id", "year").agg(F.max("round").alias("_last_round"))
    return races.select("raceId", "series_id", "year", "round").join(last, ["series_id", "year"]).select(
        "raceId", (F.col("round") / F.col("_last_round")).alias("season_progress")
    )


def _team_race_form(entries: DataFrame, lo: int, hi: int) -> DataFrame:
    """Per (constructorId, raceId): mean finishing order, averaged over a frame of the
    team's races in the same year (rows lo..hi relative to the current race)."""
    per_race = entries.groupBy("constructorId", "raceId", "year", "date").agg(
        F.avg("positionOrder").alias("_team_pos")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("constructorId", "year").orderBy("date", "raceId").rowsBetween(lo, hi)
    return per_race.select("constructorId", "raceId", F.avg("_team_pos").over(w).alias("team_rolling_avg"))


def form_features(t: dict[str, DataFrame], since: int = 2018) -> DataFrame:
    """Point-in-time form features: everything is known before the race starts."""
    e = W.split_window(_form_entries(t, since), ["driverId"], ENTRY_ORDER, "year", {
        "rolling_3race_avg": (lambda w: F.avg("positionOrder").over(w.rowsBetween(-3, -1)), "back"),
    }, before=3)
    e = W.mean_so_far(e, ["driverId", "circuitId"], "year", ENTRY_ORDER, "positionOrder", "track_avg_position")
    team = _team_race_form(e, -3, -1)
    progress = season_progress(t["races"].where(F.col("year") >= since))
    out = e.join(team, ["constructorId", "raceId"], "left").join(progress, "raceId", "left")
    return out.select(
        "resultId", "Driver", "raceName", "Team", "grid", "rolling_3race_avg", "track_avg_position",
        "season_progress", "team_rolling_avg",
        F.col("temperature").alias("weather_temp"), F.col("rainfall").alias("weather_rainfall"),
        "positionOrder",
    )


FORM_ENTRIES_CTE = f"""
SELECT r.resultId, r.raceId, r.driverId, r.constructorId, r.grid, r.positionOrder,
  ra.series_id, ra.year, ra.round, ra.circuitId, ra.date, ra.name AS raceName,
  d.forename || ' ' || d.surname AS Driver, c.name AS Team, w.temperature, w.rainfall
FROM (SELECT DISTINCT * FROM race_results) r
JOIN races ra ON r.raceId = ra.raceId
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors c ON r.constructorId = c.constructorId
LEFT JOIN ({RACE_WEATHER_CTE}) w ON w.Year = ra.year AND w.event = ra.name
WHERE ra.year >= 2018 AND ra.circuitId IN (SELECT circuitId FROM circuits)
"""

SEASON_PROGRESS_CTE = """
SELECT raceId, round / max(round) OVER (PARTITION BY series_id, year) AS season_progress
FROM races WHERE year >= 2018
"""

FORM_FEATURES_SQL = f"""
WITH e AS ({FORM_ENTRIES_CTE}),
tr AS (SELECT constructorId, raceId, year, date, avg(positionOrder) AS tp FROM e GROUP BY ALL),
tf AS (SELECT constructorId, raceId, avg(tp) OVER (PARTITION BY constructorId, year ORDER BY date, raceId
        ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS team_rolling_avg FROM tr),
sp AS ({SEASON_PROGRESS_CTE})
SELECT e.resultId, e.Driver, e.raceName, e.Team, e.grid,
  avg(e.positionOrder) OVER (PARTITION BY e.driverId ORDER BY e.date, e.raceId, e.resultId
      ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3race_avg,
  avg(e.positionOrder) OVER (PARTITION BY e.driverId, e.circuitId ORDER BY e.date, e.raceId, e.resultId
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS track_avg_position,
  sp.season_progress, tf.team_rolling_avg,
  e.temperature AS weather_temp, e.rainfall AS weather_rainfall, e.positionOrder
FROM e LEFT JOIN tf ON tf.constructorId = e.constructorId AND tf.raceId = e.raceId
LEFT JOIN sp ON sp.raceId = e.raceId
"""


def form_features_unlagged(t: dict[str, DataFrame], since: int = 2018) -> DataFrame:
    """Dashboard variant of the form features whose means include the current race."""
    e = W.split_window(_form_entries(t, since), ["driverId"], ENTRY_ORDER, "year", {
        "rolling_3race_avg": (lambda w: F.avg("positionOrder").over(w.rowsBetween(-2, 0)), "back"),
    }, before=2)
    e = W.partition_mean(e, ["driverId", "circuitId"], "positionOrder", "track_avg_position")
    e = e.withColumn("team_rolling_avg", W.rolling_mean(["constructorId", "year"], ENTRY_ORDER, "positionOrder", 3))
    progress = season_progress(t["races"].where(F.col("year") >= since))
    return e.join(progress, "raceId", "left").select(
        "resultId", "rolling_3race_avg", "track_avg_position", "team_rolling_avg", "season_progress", "positionOrder"
    )


FORM_FEATURES_UNLAGGED_SQL = f"""
WITH e AS ({FORM_ENTRIES_CTE}), sp AS ({SEASON_PROGRESS_CTE})
SELECT e.resultId,
  avg(e.positionOrder) OVER (PARTITION BY e.driverId ORDER BY e.date, e.raceId, e.resultId
      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3race_avg,
  avg(e.positionOrder) OVER (PARTITION BY e.driverId, e.circuitId) AS track_avg_position,
  avg(e.positionOrder) OVER (PARTITION BY e.constructorId, e.year ORDER BY e.date, e.raceId, e.resultId
      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS team_rolling_avg,
  sp.season_progress, e.positionOrder
FROM e LEFT JOIN sp ON sp.raceId = e.raceId
"""


# --------------------------------------------------------------------------
# Next-race features
# --------------------------------------------------------------------------

def next_race_features(t: dict[str, DataFrame]) -> DataFrame:
    """Form up to and including the current race, labelled with the driver's next finish.

    The label comes from the next entry of the same driver; a driver's last
    entry has no label and is dropped after the windows are computed.
    """
    races = t["races"].select("raceId", "series_id", "year", "round", "circuitId", "date")
    res = once(t["race_results"], "race_results", ["raceId", "driverId", "constructorId", "grid", "positionOrder"])
    e = W.split_window(res.join(races, "raceId"), ["driverId"], ENTRY_ORDER, "year", {
        "next_position": (lambda w: F.lead("positionOrder").over(w), "ahead"),
        "rolling_3race_avg": (lambda w: F.avg("positionOrder").over(w.rowsBetween(-2, 0)), "back"),
    }, before=2, after=1)
    e = W.mean_so_far(e, ["driverId", "circuitId"], "year", ENTRY_ORDER, "positionOrder", "track_avg_position", current=True)
    team = _team_race_form(e, -2, 0)
    progress = season_progress(t["races"])
    out = e.join(team, ["constructorId", "raceId"], "left").join(progress, "raceId", "left")
    return out.where(F.col("next_position").isNotNull()).select(
        "resultId", "driverId", "constructorId", "circuitId", "grid", "rolling_3race_avg",
        "track_avg_position", "season_progress", "team_rolling_avg", "next_position",
    )


NEXT_RACE_FEATURES_SQL = """
WITH e AS (
  SELECT r.resultId, r.raceId, r.driverId, r.constructorId, r.grid, r.positionOrder,
    ra.series_id, ra.year, ra.round, ra.circuitId, ra.date
  FROM (SELECT DISTINCT * FROM race_results) r JOIN races ra ON r.raceId = ra.raceId),
tr AS (SELECT constructorId, raceId, year, date, avg(positionOrder) AS tp FROM e GROUP BY ALL),
tf AS (SELECT constructorId, raceId, avg(tp) OVER (PARTITION BY constructorId, year ORDER BY date, raceId
        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS team_rolling_avg FROM tr),
sp AS (SELECT raceId, round / max(round) OVER (PARTITION BY series_id, year) AS season_progress FROM races),
f AS (
  SELECT e.*,
    lead(e.positionOrder) OVER (PARTITION BY e.driverId ORDER BY e.date, e.raceId, e.resultId) AS next_position,
    avg(e.positionOrder) OVER (PARTITION BY e.driverId ORDER BY e.date, e.raceId, e.resultId
        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3race_avg,
    avg(e.positionOrder) OVER (PARTITION BY e.driverId, e.circuitId ORDER BY e.date, e.raceId, e.resultId
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS track_avg_position
  FROM e)
SELECT f.resultId, f.driverId, f.constructorId, f.circuitId, f.grid, f.rolling_3race_avg,
  f.track_avg_position, sp.season_progress, tf.team_rolling_avg, f.next_position
FROM f LEFT JOIN tf ON tf.constructorId = f.constructorId AND tf.raceId = f.raceId
LEFT JOIN sp ON sp.raceId = f.raceId
WHERE f.next_position IS NOT NULL
"""


# --------------------------------------------------------------------------
# History table for scoring jobs
# --------------------------------------------------------------------------

HISTORY_ID_COLUMNS = ("resultId", "raceId", "driverId", "constructorId", "circuitId")
PROCESSED_STAGE_COLUMNS = [
    "resultId", "raceId", "year", "round", "driverId", "constructorId", "circuitId", "date", "grid", "positionOrder",
    "points", "laps", "pit_stop_count", "total_pit_time", "avg_pit_time", "temperature", "rainfall", "is_wet", "win",
    "position_gain",
]


def clean_history(df: DataFrame) -> DataFrame:
    """Coerce a stage output into the history table scoring jobs read.

    Id columns stay bigint; other numeric columns become double (non-numeric
    text becomes NULL); a win flag is derived when absent; dates are parsed;
    numeric gaps take each column's exact median over the whole table.
    """
    from pyspark.sql import types as T

    from pitwall.operators.cleaning import coerce_types, impute

    numeric = [
        f.name for f in df.schema.fields
        if f.name not in HISTORY_ID_COLUMNS and f.name != "win"
        and isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType))
    ]
    out = coerce_types(df, {c: "double" for c in numeric})
    if "win" not in out.columns:
        out = out.withColumn("win", C.win_flag("positionOrder"))
    if "date" in out.columns:
        out = out.withColumn("date", C.parse_date("date"))
    return impute(out, numeric, "median")


CLEAN_HISTORY_SQL = f"""
WITH p AS (SELECT {", ".join(PROCESSED_STAGE_COLUMNS)} FROM ({PROCESSED_CTE}))
SELECT resultId, raceId, coalesce(year::DOUBLE, (SELECT median(year) FROM p)) AS year,
  coalesce(round::DOUBLE, (SELECT median(round) FROM p)) AS round, driverId, constructorId, circuitId, date,
  coalesce(grid::DOUBLE, (SELECT median(grid) FROM p)) AS grid,
  coalesce(positionOrder::DOUBLE, (SELECT median(positionOrder) FROM p)) AS positionOrder,
  coalesce(points, (SELECT median(points) FROM p)) AS points,
  coalesce(laps::DOUBLE, (SELECT median(laps) FROM p)) AS laps,
  coalesce(pit_stop_count::DOUBLE, (SELECT median(pit_stop_count) FROM p)) AS pit_stop_count,
  coalesce(total_pit_time::DOUBLE, (SELECT median(total_pit_time) FROM p)) AS total_pit_time,
  coalesce(avg_pit_time::DOUBLE, (SELECT median(avg_pit_time) FROM p)) AS avg_pit_time,
  coalesce(temperature, (SELECT median(temperature) FROM p)) AS temperature,
  coalesce(rainfall, (SELECT median(rainfall) FROM p)) AS rainfall,
  coalesce(is_wet::DOUBLE, (SELECT median(is_wet) FROM p)) AS is_wet,
  win, coalesce(position_gain::DOUBLE, (SELECT median(position_gain) FROM p)) AS position_gain
FROM p
"""


# --------------------------------------------------------------------------
# Season winners
# --------------------------------------------------------------------------

def season_winners(t: dict[str, DataFrame], year: int = 2023) -> DataFrame:
    """The winning result(s) of every race of one season, for every series."""
    races = t["races"].where(F.col("year") == year).select(
        "raceId", "series_id", "round", F.col("name").alias("raceName"), "date"
    )
    wins = once(t["race_results"], "race_results", ["raceId", "driverId", "positionOrder", "points"]).where(
        F.col("positionOrder") == 1
    )
    refs = t["drivers"].select("driverId", "driverRef")
    return wins.join(races, "raceId").join(refs, "driverId", "left").select(
        "raceId", "series_id", "round", "raceName", "date", "resultId", "driverId", "driverRef", "points"
    )


SEASON_WINNERS_SQL = """
SELECT ra.raceId, ra.series_id, ra.round, ra.name AS raceName, ra.date, r.resultId, r.driverId,
  d.driverRef, r.points
FROM (SELECT DISTINCT * FROM race_results) r JOIN races ra ON r.raceId = ra.raceId
LEFT JOIN drivers d ON d.driverId = r.driverId
WHERE r.positionOrder = 1 AND ra.year = 2023
"""


# --------------------------------------------------------------------------
# Jobs over a dataset root
# --------------------------------------------------------------------------

ENTRY_TABLES = ("race_results", "races", "pit_stops", "weather")


def _t(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, names)


def pit_stop_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Pit-stop count, total and longest stationary time per driver and race."""
    return pit_stop_summary(_t(spark, root, "pit_stops")["pit_stops"])


def pre_race_form_and_stops_job(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's form before every race since 2018 and the stops made in it."""
    return pre_race_form_and_stops(_t(spark, root, "race_results", "races", "pit_stops"))


def merged_race_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the merged star join; return the stored table."""
    df = merged_entries(_t(spark, root, "race_results", "races", "drivers", "constructors"))
    return store_and_read(spark, df, output_path(spark, root, "merged_race_entries"))


def processed_race_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the processed entries table; a rerun overwrites it."""
    df = processed_entries(_t(spark, root, *ENTRY_TABLES))
    return store_and_read(spark, df, output_path(spark, root, "processed_race_entries"))


def enhanced_win_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the seven win-model features of every processed entry."""
    t = _t(spark, root, *ENTRY_TABLES, "circuits")
    df = enhanced_features(processed_entries(t), t["circuits"])
    return store_and_read(spark, df, output_path(spark, root, "enhanced_win_features"))


def form_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time form features for finishing-position models since 2018."""
    return form_features(_t(spark, root, "race_results", "races", "drivers", "constructors", "circuits", "weather"))


def form_features_unlagged_job(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard form features whose means include the current race."""
    return form_features_unlagged(_t(spark, root, "race_results", "races", "drivers", "constructors", "circuits"))


def next_race_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Features and next-race label per driver entry."""
    return next_race_features(_t(spark, root, "race_results", "races", "circuits"))


def clean_history_job(spark: SparkSession, root: str) -> DataFrame:
    """History for scoring jobs from the first stored stage output that exists.

    Stage outputs are looked up in the order enhanced, merged, processed. The
    job stores the processed stage afresh in a folder of its own run, so that
    it follows the input tables.
    """
    store = new_run_dir(spark, root, "clean_history")
    stages = [f"{store}/{name}" for name in ("enhanced_win_features", "merged_race_entries", "processed_race_entries")]
    write_table(processed_entries(_t(spark, root, *ENTRY_TABLES)).select(*PROCESSED_STAGE_COLUMNS), stages[-1])
    _, df = scan_first_available(spark, stages)
    return clean_history(df)


def season_winners_job(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Winners of every race of a season (default 2023), for every series."""
    return season_winners(_t(spark, root, "race_results", "races", "drivers"), year)
