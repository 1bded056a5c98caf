"""Races as their laps tell them: pace of every entry, running order, tyre strategies and pace in the rain.

A race's laps carry its season and name, and a driver's carry the car number.
Laps are reduced to one row per car and race before they meet the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null, parse_duration_seconds
from pitwall.plans.timing import seconds_between
from pitwall.sources.tables import once, read_tables, store_and_read
from pitwall.store import output_path

RACE = ["year", "event"]
CAR = [*RACE, "DriverNumber"]


def attach_to_results(cars: DataFrame, results: DataFrame, races: DataFrame, columns: list[str], how: str = "left") -> DataFrame:
    """Results with what is known of their car in their race's laps.

    ``cars`` has one row per season, event and car number. The race must have
    laps; with ``how="inner"`` the result's own car must have some as well.
    """
    calendar = races.select("raceId", "circuitId", F.col("year"), F.col("name").alias("event"))
    timed = calendar.join(cars.select(*RACE).distinct(), RACE, "left_semi")
    res = once(results, "race_results", ["raceId", "driverId", "number", *columns]).join(timed, "raceId")
    return res.withColumn("DriverNumber", F.col("number").cast("string")).join(cars, CAR, how)


# --------------------------------------------------------------------------
# Pace of every entry
# --------------------------------------------------------------------------


def timed_pace_features(laps: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Best qualifying lap and median race lap of every entry, and their gaps to the best of the race.

    Gaps are shares of the best value (0.01 is one percent slower). Entries
    without timed laps, or without a car number, have no race laps and NULL elsewhere.
    """
    times = once(laps, "laps", ["DriverNumber", "lap_time"]).select(*CAR, "session", nan_to_null("lap_time").alias("lap_time"))

    def of(session: str) -> Column:
        return F.when(F.col("session") == session, F.col("lap_time"))

    # A car has some dozens of laps in a race, so the median's values fit any task.
    cars = times.groupBy(*CAR).agg(
        F.min(of("Q")).alias("quali_best"), F.count(of("R")).alias("race_laps"), F.median(of("R")).alias("race_median")
    )
    best = cars.groupBy(*RACE).agg(F.min("quali_best").alias("_best"))
    entries = attach_to_results(cars, results, races, []).join(best, RACE)
    fastest = F.min("race_median").over(Window.partitionBy("raceId"))
    return entries.select(
        "resultId", "raceId", "driverId", "quali_best", (F.col("quali_best") / F.col("_best") - 1).alias("quali_gap"),
        F.coalesce("race_laps", F.lit(0)).alias("race_laps"), "race_median", (F.col("race_median") / fastest - 1).alias("race_gap"),
    )


def timed_pace_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying and race pace of every entry, stored for model training."""
    t = read_tables(spark, root, ["laps", "race_results", "races"])
    return store_and_read(spark, timed_pace_features(t["laps"], t["race_results"], t["races"]), output_path(spark, root, "timed_pace_features"))


TIMED_PACE_FEATURES_SQL = """
WITH l AS (SELECT DISTINCT * FROM laps),
q AS (SELECT ra.raceId, l.* FROM l JOIN races ra ON ra.year = l.year AND ra.name = l.event),
b AS (SELECT raceId, min(lap_time) FILTER (WHERE session = 'Q') AS best FROM q GROUP BY raceId),
p AS (SELECT r.resultId, r.raceId, r.driverId, min(q.lap_time) FILTER (WHERE q.session = 'Q') AS quali_best,
  count(q.lap_time) FILTER (WHERE q.session = 'R') AS race_laps, median(q.lap_time) FILTER (WHERE q.session = 'R') AS race_median
  FROM (SELECT DISTINCT * FROM race_results) r LEFT JOIN q ON q.raceId = r.raceId AND q.DriverNumber = r.number::VARCHAR
  GROUP BY ALL)
SELECT resultId, p.raceId, driverId, quali_best, quali_best / best - 1 AS quali_gap, race_laps, race_median,
  race_median / min(race_median) OVER (PARTITION BY p.raceId) - 1 AS race_gap
FROM p JOIN b ON b.raceId = p.raceId
"""


# --------------------------------------------------------------------------
# Running order
# --------------------------------------------------------------------------


def race_running_order(laps: DataFrame) -> DataFrame:
    """Position, gaps in seconds and places gained of every driver after every race lap.

    The car ahead is the nearest one that finished the lap strictly earlier.
    """
    race = once(laps.where(F.col("session") == "R"), "laps", ["lap_end"])
    ticks = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("lap_end"))
    race = race.select(*RACE, "Driver", "lap_number", "lap_end", ticks.alias("_ticks"))
    # One lap of one race: at most a field of cars.
    field = Window.partitionBy(*RACE, "lap_number")
    earlier = field.orderBy("_ticks").rangeBetween(Window.unboundedPreceding, -1)
    placed = race.select(
        *RACE, "Driver", "lap_number", F.rank().over(field.orderBy("_ticks")).alias("position"),
        seconds_between(F.min("lap_end").over(field), F.col("lap_end")).alias("gap_to_leader"),
        ((F.col("_ticks") - F.max("_ticks").over(earlier)) / 1e6).alias("gap_ahead"),
    )
    own = Window.partitionBy(*RACE, "Driver").orderBy("lap_number").rangeBetween(-1, -1)
    return placed.withColumn("places_gained", F.max("position").over(own) - F.col("position"))


def race_running_order_job(spark: SparkSession, root: str) -> DataFrame:
    """The running order of every race, lap by lap."""
    return race_running_order(read_tables(spark, root, ["laps"])["laps"])


RACE_RUNNING_ORDER_SQL = """
WITH l AS (SELECT DISTINCT year, event, Driver, lap_number, lap_end FROM laps WHERE session = 'R'),
p AS (SELECT a.year, a.event, a.Driver, a.lap_number, (1 + count(b.Driver) FILTER (WHERE b.lap_end < a.lap_end))::INTEGER AS position,
  (epoch_us(a.lap_end) - min(epoch_us(b.lap_end))) / 1e6 AS gap_to_leader,
  (epoch_us(a.lap_end) - max(epoch_us(b.lap_end)) FILTER (WHERE b.lap_end < a.lap_end)) / 1e6 AS gap_ahead
  FROM l a JOIN l b ON a.year = b.year AND a.event = b.event AND a.lap_number = b.lap_number GROUP BY a.year, a.event, a.Driver, a.lap_number, a.lap_end)
SELECT p.*, (o.position - p.position)::INTEGER AS places_gained
FROM p LEFT JOIN p o ON o.year = p.year AND o.event = p.event AND o.Driver = p.Driver AND o.lap_number = p.lap_number - 1
"""


# --------------------------------------------------------------------------
# Tyre strategies
# --------------------------------------------------------------------------

UNKNOWN_COMPOUND = "?"


def car_strategies(laps: DataFrame) -> DataFrame:
    """The compounds of each car's race stints, in order, such as SOFT-HARD-HARD.

    A stint's compound is the one of most of its laps; ties go to the first by code point.
    """
    race = once(laps.where(F.col("session") == "R"), "laps", ["DriverNumber", "stint", "compound"])
    uses = race.groupBy(*CAR, "stint", "compound").agg(F.count(F.lit(1)).alias("n"))
    likeliest = F.min(F.when(F.col("compound").isNotNull(), F.struct((-F.col("n")).alias("less"), "compound")))
    stints = uses.groupBy(*CAR, "stint").agg(F.coalesce(likeliest["compound"], F.lit(UNKNOWN_COMPOUND)).alias("compound"))
    ordered = F.array_sort(F.collect_list(F.struct("stint", "compound")))["compound"]
    return stints.groupBy(*CAR).agg(F.array_join(ordered, "-").alias("strategy"))


def tyre_strategies(laps: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """How often each strategy was driven at each circuit, and where it finished."""
    entries = attach_to_results(car_strategies(laps), results, races, ["grid", "positionOrder"], "inner")
    return entries.groupBy("circuitId", "strategy").agg(
        F.countDistinct("raceId").alias("races"), F.count(F.lit(1)).alias("entries"), F.min("positionOrder").alias("best_position"),
        F.avg("positionOrder").alias("mean_position"), F.avg(F.when(F.col("grid") > 0, F.col("grid") - F.col("positionOrder"))).alias("mean_places_gained"),
    )


def tyre_strategies_job(spark: SparkSession, root: str) -> DataFrame:
    """Tyre strategies at every circuit."""
    t = read_tables(spark, root, ["laps", "race_results", "races"])
    return tyre_strategies(t["laps"], t["race_results"], t["races"])


TYRE_STRATEGIES_SQL = """
WITH l AS (SELECT DISTINCT * FROM laps WHERE session = 'R'),
u AS (SELECT year, event, DriverNumber, stint, compound, count(*) AS n FROM l GROUP BY ALL),
s AS (SELECT year, event, DriverNumber, stint, coalesce(first(compound ORDER BY compound IS NULL, n DESC, compound), '?') AS compound FROM u GROUP BY ALL),
c AS (SELECT year, event, DriverNumber, string_agg(compound, '-' ORDER BY stint) AS strategy FROM s GROUP BY ALL)
SELECT ra.circuitId, c.strategy, count(DISTINCT r.raceId) AS races, count(*) AS entries, min(r.positionOrder) AS best_position,
  avg(r.positionOrder) AS mean_position, avg(r.grid - r.positionOrder) FILTER (WHERE r.grid > 0) AS mean_places_gained
FROM (SELECT DISTINCT * FROM race_results) r JOIN races ra ON ra.raceId = r.raceId
JOIN c ON c.year = ra.year AND c.event = ra.name AND c.DriverNumber = r.number::VARCHAR
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Pace in the rain
# --------------------------------------------------------------------------


def laps_with_weather(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Every race lap with whether it rained when it began; NULL before the first sample.

    Sample times count from the session's first lap. Laps and samples of a
    session are put in one order, and each lap takes the latest sample before it.
    """
    race = once(laps.where(F.col("session") == "R"), "laps", ["DriverNumber", "lap_time", "lap_start"])
    begins = race.groupBy(*RACE).agg(F.min("lap_start").alias("_begin"))
    race = race.join(begins, RACE).select(
        *RACE, "Driver", "DriverNumber", "lap_number", nan_to_null("lap_time").alias("lap_time"),
        F.timestamp_diff("MICROSECOND", F.col("_begin"), F.col("lap_start")).alias("_at"), F.lit(None).cast("boolean").alias("_rain"),
    )
    samples = weather.where((F.col("session") == "R") & F.col("Rainfall").isNotNull())
    taken = F.round(parse_duration_seconds("Time") * 1e6).cast("long")
    samples = samples.groupBy(F.col("Year").alias("year"), "event", taken.alias("_at")).agg(F.max("Rainfall").alias("_rain")).where("_at IS NOT NULL")
    # A sample at the very start of a lap comes before it.
    order = Window.partitionBy(*RACE).orderBy("_at", F.col("_rain").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    together = race.unionByName(samples, allowMissingColumns=True)
    known = together.withColumn("rain", F.last("_rain", ignorenulls=True).over(order))
    return known.where(F.col("lap_number").isNotNull()).drop("_at", "_rain")


def rain_pace(weather_laps: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's mean lap time on wet and dry laps, as a share of the field's median on the same lap."""
    entries = attach_to_results(weather_laps, results, races, [], "inner").where(F.col("lap_time").isNotNull() & F.col("rain").isNotNull())
    # One lap of one race: at most a field of cars.
    field = entries.groupBy("raceId", "lap_number").agg(F.median("lap_time").alias("_median"))
    paced = entries.join(field, ["raceId", "lap_number"]).withColumn("pace", F.col("lap_time") / F.col("_median"))
    wet = F.col("rain")
    return paced.groupBy("driverId").agg(
        F.count_if(wet).alias("rain_laps"), F.count_if(~wet).alias("dry_laps"), F.avg(F.when(wet, F.col("pace"))).alias("rain_pace"),
        F.avg(F.when(~wet, F.col("pace"))).alias("dry_pace"),
    )


def rain_pace_job(spark: SparkSession, root: str) -> DataFrame:
    """Who is fast in the rain; every race lap is stored with its weather."""
    t = read_tables(spark, root, ["laps", "weather", "race_results", "races"])
    stored = store_and_read(spark, laps_with_weather(t["laps"], t["weather"]), output_path(spark, root, "race_laps_with_weather"))
    return rain_pace(stored, t["race_results"], t["races"])


RAIN_PACE_SQL = """
WITH l AS (SELECT DISTINCT * FROM laps WHERE session = 'R'),
b AS (SELECT year, event, min(lap_start) AS begin FROM l GROUP BY ALL),
w AS (SELECT Year AS year, event, epoch_us(Time::INTERVAL) AS at, bool_or(Rainfall) AS rain
  FROM weather WHERE session = 'R' GROUP BY ALL),
k AS (SELECT l.*, epoch_us(l.lap_start) - epoch_us(b.begin) AS at FROM l JOIN b ON b.year = l.year AND b.event = l.event),
j AS (SELECT k.*, w.rain FROM k ASOF JOIN w ON w.year = k.year AND w.event = k.event AND k.at >= w.at),
e AS (SELECT r.raceId, r.driverId, j.lap_number, j.lap_time, j.rain FROM (SELECT DISTINCT * FROM race_results) r
  JOIN races ra ON ra.raceId = r.raceId JOIN j ON j.year = ra.year AND j.event = ra.name AND j.DriverNumber = r.number::VARCHAR
  WHERE j.lap_time IS NOT NULL AND j.rain IS NOT NULL),
p AS (SELECT *, lap_time / median(lap_time) OVER (PARTITION BY raceId, lap_number) AS pace FROM e)
SELECT driverId, count(*) FILTER (WHERE rain) AS rain_laps, count(*) FILTER (WHERE NOT rain) AS dry_laps,
  avg(pace) FILTER (WHERE rain) AS rain_pace, avg(pace) FILTER (WHERE NOT rain) AS dry_pace
FROM p GROUP BY driverId
"""
