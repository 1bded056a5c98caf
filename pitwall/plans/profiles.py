"""Exploration and profiling jobs over results and entry tables.

Each ``*_job`` reads a dataset root and returns a lazy plan; the SQL
constants state the same results for DuckDB and serve as tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import columns as C
from pitwall.operators import profiling as P
from pitwall.operators import windows as W
from pitwall.operators.cleaning import column_stats, impute
from pitwall.operators.relational import union_all
from pitwall.plans import entries as E
from pitwall.sources.tables import COPY_KEYS, SCHEMAS, once, read_tables

def latest_first():
    """Entry order from the latest entry to the earliest."""
    return [F.col("date").desc(), F.col("raceId").desc(), F.col("resultId").desc()]


def _t(spark, root, *names):
    return read_tables(spark, root, names)


def _processed(spark, root):
    return E.processed_entries(_t(spark, root, *E.ENTRY_TABLES))


def _history(spark, root):
    return E.feature_history(_t(spark, root, *E.ENTRY_TABLES, "circuits"))


DISTINCT_RESULTS = "(SELECT DISTINCT * FROM race_results)"

# --------------------------------------------------------------------------
# Per-circuit, per-driver and whole-table summaries
# --------------------------------------------------------------------------


def track_difficulty_score(results: DataFrame, races: DataFrame) -> DataFrame:
    """Mean places lost from grid to finish per circuit, attached to every entry there."""
    e = once(results, "race_results", ["raceId", "grid", "positionOrder"]).join(races.select("raceId", "circuitId"), "raceId")
    e = e.withColumn("Quali_Race_Delta", C.quali_race_delta("grid", "positionOrder"))
    per_circuit = e.groupBy("circuitId").agg(F.avg("Quali_Race_Delta").alias("track_difficulty_score"))
    return e.join(per_circuit, "circuitId").select("resultId", "circuitId", "Quali_Race_Delta", "track_difficulty_score")


def track_difficulty_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Circuit difficulty as mean places lost, on every entry at the circuit."""
    t = _t(spark, root, "race_results", "races")
    return track_difficulty_score(t["race_results"], t["races"])


TRACK_DIFFICULTY_SCORE_SQL = f"""
SELECT r.resultId, ra.circuitId, r.positionOrder - r.grid AS Quali_Race_Delta,
  avg(r.positionOrder - r.grid) OVER (PARTITION BY ra.circuitId) AS track_difficulty_score
FROM {DISTINCT_RESULTS} r JOIN races ra ON r.raceId = ra.raceId
"""


def career_summary(results: DataFrame) -> DataFrame:
    """Entries, mean finishing position, mean points and wins per driver."""
    r = once(results, "race_results", ["driverId", "positionOrder", "points"])
    return r.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("positionOrder").alias("mean_position"),
        F.avg("points").alias("mean_points"),
        F.count(F.when(F.col("positionOrder") == 1, F.lit(1))).alias("wins"),
    )


def career_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Career record per driver."""
    return career_summary(_t(spark, root, "race_results")["race_results"])


CAREER_SUMMARY_SQL = f"""
SELECT driverId, count(*)::BIGINT AS entries, avg(positionOrder) AS mean_position,
  avg(points) AS mean_points, count(*) FILTER (WHERE positionOrder = 1)::BIGINT AS wins
FROM {DISTINCT_RESULTS} GROUP BY driverId
"""


def global_stats(processed: DataFrame) -> DataFrame:
    """Whole-table checks: win rate, pit stops, wet entries, grid and position spread."""
    return processed.agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("win").alias("win_rate"),
        F.avg("pit_stop_count").alias("mean_pit_stops"),
        F.max("pit_stop_count").alias("max_pit_stops"),
        F.sum("is_wet").cast("long").alias("wet_entries"),
        F.avg("grid").alias("mean_grid"),
        F.stddev_samp("positionOrder").alias("std_position"),
    )


def global_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """One-row sanity profile of the processed entries."""
    return global_stats(_processed(spark, root))


GLOBAL_STATS_SQL = f"""
SELECT count(*)::BIGINT AS entries, avg(win) AS win_rate, avg(pit_stop_count) AS mean_pit_stops,
  max(pit_stop_count)::BIGINT AS max_pit_stops, sum(is_wet)::BIGINT AS wet_entries,
  avg(grid) AS mean_grid, stddev_samp(positionOrder) AS std_position
FROM ({E.PROCESSED_CTE})
"""


def position_gain_wet_dry(processed: DataFrame) -> DataFrame:
    """Entries and mean places gained in wet and in dry races."""
    return processed.groupBy("is_wet").agg(
        F.count(F.lit(1)).alias("entries"), F.avg("position_gain").alias("mean_position_gain")
    )


def position_gain_wet_dry_job(spark: SparkSession, root: str) -> DataFrame:
    """Wet against dry: mean places gained from grid to finish."""
    return position_gain_wet_dry(_processed(spark, root))


POSITION_GAIN_WET_DRY_SQL = f"""
SELECT is_wet, count(*)::BIGINT AS entries, avg(position_gain) AS mean_position_gain
FROM ({E.PROCESSED_CTE}) GROUP BY is_wet
"""


def top_winners(results: DataFrame, drivers: DataFrame, k: int = 10) -> DataFrame:
    """The k drivers with most wins, ties by driverRef then driverId."""
    wins = (
        once(results, "race_results", ["driverId", "positionOrder"])
        .where(F.col("positionOrder") == 1)
        .groupBy("driverId").agg(F.count(F.lit(1)).alias("wins"))
        .join(drivers.select("driverId", "driverRef"), "driverId", "left")
    )
    order = [F.col("wins").desc(), F.col("driverRef").asc_nulls_last(), F.col("driverId").asc()]
    top = wins.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one task is free.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("place"), "driverId", "driverRef", "wins")


def top_winners_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten drivers with the most race wins."""
    t = _t(spark, root, "race_results", "drivers")
    return top_winners(t["race_results"], t["drivers"])


TOP_WINNERS_SQL = f"""
WITH w AS (SELECT r.driverId, d.driverRef, count(*)::BIGINT AS wins
  FROM {DISTINCT_RESULTS} r LEFT JOIN drivers d ON d.driverId = r.driverId
  WHERE r.positionOrder = 1 GROUP BY r.driverId, d.driverRef)
SELECT (row_number() OVER (ORDER BY wins DESC, driverRef ASC NULLS LAST, driverId))::INTEGER AS place,
  driverId, driverRef, wins
FROM w QUALIFY place <= 10
"""


# --------------------------------------------------------------------------
# Recent per-driver profiles for scoring
# --------------------------------------------------------------------------

RECENT_PROFILE_COLUMNS = [
    "Quali_Race_Delta", "Driver_Consistency", "Constructor_Form", "Avg_Stint_Length",
    "pit_stop_count", "total_pit_time", "points", "laps",
]


def recent_profile(history: DataFrame, cols=RECENT_PROFILE_COLUMNS, n: int = 5) -> DataFrame:
    """Per driver: exact medians over their last n entries and their latest team.

    A column with no value among the n entries takes its whole-history median.
    """
    recent = W.last_n(history, ["driverId"], latest_first(), n)
    fallback = column_stats(history, cols, "median")
    agg = recent.groupBy("driverId").agg(
        F.min_by("constructorId", "_recent").alias("constructorId"),
        *[F.median(C.nan_to_null(F.col(c).cast("double"))).alias(c) for c in cols],
    )
    return agg.select(
        "driverId", "constructorId",
        *[F.coalesce(F.col(c), F.lit(fallback[c]).cast("double")).alias(c) for c in cols],
    )


def recent_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-driver medians of form and pit features over the last five entries."""
    return recent_profile(_history(spark, root))


RECENT_PROFILE_SQL = f"""
WITH h AS ({E.FEATURE_HISTORY_CTE}),
r AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY date DESC, raceId DESC, resultId DESC) AS rn FROM h),
g AS (SELECT driverId, arg_min(constructorId, rn) AS constructorId,
  {", ".join(f"median({c}::DOUBLE) AS {c}" for c in RECENT_PROFILE_COLUMNS)}
  FROM r WHERE rn <= 5 GROUP BY driverId)
SELECT driverId, constructorId,
  {", ".join(f"coalesce({c}, (SELECT median({c}::DOUBLE) FROM h)) AS {c}" for c in RECENT_PROFILE_COLUMNS)}
FROM g
"""

# Pit defaults for a driver without recent stops: stops per race and total milliseconds.
DEFAULT_PIT_STOPS = 2.5
DEFAULT_PIT_TIME = 30000.0


def recent_pit_profile(processed: DataFrame, n: int = 5) -> DataFrame:
    """Per driver: mean stop count and pit time over the last n entries, with defaults."""
    recent = W.last_n(processed, ["driverId"], latest_first(), n)
    return recent.groupBy("driverId").agg(
        F.coalesce(F.avg("pit_stop_count"), F.lit(DEFAULT_PIT_STOPS)).alias("mean_pit_stops"),
        F.coalesce(F.avg("total_pit_time"), F.lit(DEFAULT_PIT_TIME)).alias("mean_pit_time"),
    )


def recent_pit_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-driver recent pit-stop means with the project's defaults."""
    return recent_pit_profile(_processed(spark, root))


RECENT_PIT_PROFILE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY date DESC, raceId DESC, resultId DESC) AS rn
  FROM ({E.PROCESSED_CTE}))
SELECT driverId, coalesce(avg(pit_stop_count), 2.5) AS mean_pit_stops,
  coalesce(avg(total_pit_time), 30000.0) AS mean_pit_time
FROM r WHERE rn <= 5 GROUP BY driverId
"""


# --------------------------------------------------------------------------
# Column profiles
# --------------------------------------------------------------------------

def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Type, non-NULL and NULL counts of every raw results column, repeats included."""
    return P.null_profile(_t(spark, root, "race_results")["race_results"])


def _null_profile_sql() -> str:
    from pitwall.sources.tables import SCHEMAS

    parts = [
        f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"count({f.name})::BIGINT AS non_null, (count(*) - count({f.name}))::BIGINT AS nulls FROM race_results"
        for f in SCHEMAS["race_results"].fields
    ]
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

DESCRIBE_COLUMNS = [
    "grid", "positionOrder", "points", "laps", "pit_stop_count", "total_pit_time",
    "avg_pit_time", "temperature", "rainfall",
]


def describe_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of the numeric entry columns."""
    return P.describe(_processed(spark, root), DESCRIBE_COLUMNS)


DESCRIBE_COLUMNS_SQL = f"WITH p AS ({E.PROCESSED_CTE})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM p"
    for c in DESCRIBE_COLUMNS
)

#: Tables of race results whose text columns are summarized.
TEXT_TABLES = ("circuits", "constructors", "finish_status", "drivers", "races", "race_results", "pit_stops")


def describe_text_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary of every text column of the results tables, repeated deliveries counted once."""
    t = _t(spark, root, *TEXT_TABLES)
    parts = []
    for name, df in t.items():
        rows = once(df, name) if name in COPY_KEYS else df.dropDuplicates()
        parts.append(P.describe_text(rows).select(F.lit(name).alias("table_name"), "*"))
    return union_all(*parts)


def _text_columns_sql() -> str:
    columns = [(t, f.name) for t in TEXT_TABLES for f in SCHEMAS[t].fields if f.dataType.simpleString() == "string"]
    return "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS distinct_values,
  (SELECT {c} FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS freq
FROM (SELECT DISTINCT * FROM {t})"""
        for t, c in columns
    )


DESCRIBE_TEXT_COLUMNS_SQL = _text_columns_sql()


CORRELATION_COLUMNS = [
    "grid", "positionOrder", "points", "laps", "pit_stop_count", "total_pit_time", "temperature",
    "rainfall", "Quali_Race_Delta", "Driver_Consistency", "Constructor_Form", "Avg_Stint_Length",
    "Weather_Impact",
]


def correlation_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of entry and feature columns."""
    return P.correlation_matrix(_history(spark, root), CORRELATION_COLUMNS)


def _correlation_sql(filled: bool = False) -> str:
    history = E.FEATURE_HISTORY_CTE
    if filled:
        gaps = ", ".join(f"coalesce({c}::DOUBLE, median({c}::DOUBLE) OVER ()) AS {c}" for c in CORRELATION_COLUMNS)
        history = f"SELECT {gaps} FROM ({history})"
    parts = []
    for a in CORRELATION_COLUMNS:
        for b in CORRELATION_COLUMNS:
            # Pair statistics are symmetric; compute them on the ordered pair (first, second).
            x, y = sorted([a, b], key=CORRELATION_COLUMNS.index)
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)::BIGINT AS pairs, "
                f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN "
                f"greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END AS r FROM h"
            )
    return f"WITH h AS ({history})\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def filled_correlation_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations after gaps are filled with each column's median, so every pair covers all entries."""
    return P.correlation_matrix(impute(_history(spark, root), CORRELATION_COLUMNS, "median"), CORRELATION_COLUMNS)


FILLED_CORRELATION_MATRIX_SQL = _correlation_sql(filled=True)


def value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each finishing-position text, most frequent first."""
    r = once(_t(spark, root, "race_results")["race_results"], "race_results", ["positionText"])
    return P.value_counts(r, "positionText")


VALUE_COUNTS_SQL = f"""
WITH c AS (SELECT positionText AS value, count(*)::BIGINT AS count FROM {DISTINCT_RESULTS}
  WHERE positionText IS NOT NULL GROUP BY positionText)
SELECT (row_number() OVER (ORDER BY count DESC, value ASC))::INTEGER AS rank, value, count,
  count / sum(count) OVER () AS share
FROM c
"""


def box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of finishing position by number of pit stops."""
    return P.box_stats(_processed(spark, root), "pit_stop_count", "positionOrder")


BOX_STATS_SQL = f"""
WITH p AS ({E.PROCESSED_CTE}),
q AS (SELECT pit_stop_count, count(positionOrder)::BIGINT AS n,
  quantile_cont(positionOrder, 0.25) AS q1, quantile_cont(positionOrder, 0.5) AS median,
  quantile_cont(positionOrder, 0.75) AS q3 FROM p GROUP BY pit_stop_count),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.pit_stop_count, f.n, f.q1, f.median, f.q3,
  least(min(p.positionOrder) FILTER (WHERE p.positionOrder >= f.lo), f.q1)::DOUBLE AS lower_whisker,
  greatest(max(p.positionOrder) FILTER (WHERE p.positionOrder <= f.hi), f.q3)::DOUBLE AS upper_whisker,
  count(*) FILTER (WHERE p.positionOrder < f.lo OR p.positionOrder > f.hi)::BIGINT AS outliers
FROM f JOIN p ON p.pit_stop_count = f.pit_stop_count
GROUP BY f.pit_stop_count, f.n, f.q1, f.median, f.q3, f.lo, f.hi
"""


def histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width bins of pit-stop durations."""
    stops = once(_t(spark, root, "pit_stops")["pit_stops"], "pit_stops", ["milliseconds"])
    return P.histogram(stops, "milliseconds", 30)


HISTOGRAM_SQL = """
WITH v AS (SELECT milliseconds::DOUBLE AS x FROM (SELECT DISTINCT * FROM pit_stops) WHERE milliseconds IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM v),
b AS (SELECT CASE WHEN s.w > 0 THEN least(floor((v.x - s.lo) / s.w)::INTEGER + 1, 30) ELSE 1 END AS bin, count(*) AS c
  FROM v, s GROUP BY 1)
SELECT g.bin::INTEGER AS bin, s.lo + (g.bin - 1) * s.w AS lower, s.lo + g.bin * s.w AS upper,
  coalesce(b.c, 0)::BIGINT AS count
FROM range(1, 31) g(bin) CROSS JOIN s LEFT JOIN b ON b.bin = g.bin
"""


def density_job(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of places gained, on 200 grid points."""
    r = once(_t(spark, root, "race_results")["race_results"], "race_results", ["grid", "positionOrder"])
    return P.density(r.select(C.position_gain("grid", "positionOrder").alias("gain")), "gain", 200)


DENSITY_SQL = f"""
WITH v AS (SELECT (grid - positionOrder)::DOUBLE AS x FROM {DISTINCT_RESULTS}),
s AS (SELECT count(x) AS n, stddev_samp(x) * pow(count(x), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT k, s.lo + k * (s.hi - s.lo) / 199 AS p FROM range(200) t(k), s)
SELECT g.k::INTEGER AS k, g.p AS x,
  CASE WHEN s.n >= 2 AND s.h > 0 THEN
    sum(exp(-((g.p - v.x) / s.h) * ((g.p - v.x) / s.h) / 2)) / (s.n * s.h * sqrt(2 * pi())) END AS density
FROM g CROSS JOIN s CROSS JOIN v GROUP BY g.k, g.p, s.n, s.h
"""


def group_mean_ci_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean finishing position per temperature band with a 95% interval."""
    p = _processed(spark, root).withColumn("temp_category", C.temp_category("temperature"))
    return P.group_mean_ci(p, "temp_category", "positionOrder")


GROUP_MEAN_CI_SQL = f"""
WITH p AS (SELECT *, CASE WHEN temperature <= 15 THEN 'cold' WHEN temperature <= 25 THEN 'moderate'
  WHEN temperature > 25 THEN 'hot' END AS temp_category FROM ({E.PROCESSED_CTE}))
SELECT temp_category, count(positionOrder)::BIGINT AS n, avg(positionOrder) AS mean,
  CASE WHEN count(*) >= 2 THEN avg(positionOrder) - 1.96 * stddev_samp(positionOrder) / sqrt(count(*)) END AS lower,
  CASE WHEN count(*) >= 2 THEN avg(positionOrder) + 1.96 * stddev_samp(positionOrder) / sqrt(count(*)) END AS upper
FROM p GROUP BY temp_category
"""


def era_pit_stops(processed: DataFrame) -> DataFrame:
    """Pit-stop counts per racing era (right-closed bins)."""
    p = processed.withColumn("era", C.era("year"))
    stops = F.col("pit_stop_count")
    return p.groupBy("era").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(stops > 0, F.lit(1))).alias("entries_with_stops"),
        F.avg(stops).alias("mean_pit_stops"),
        F.median(F.when(stops > 0, stops)).alias("median_pit_stops"),
    )


def era_pit_stops_job(spark: SparkSession, root: str) -> DataFrame:
    """Pit-stop counts by racing era."""
    return era_pit_stops(_processed(spark, root))


ERA_PIT_STOPS_SQL = f"""
WITH p AS (SELECT *, CASE WHEN year > 1950 AND year <= 1980 THEN '1950-1980'
  WHEN year > 1980 AND year <= 1990 THEN '1981-1990' WHEN year > 1990 AND year <= 2000 THEN '1991-2000'
  WHEN year > 2000 AND year <= 2010 THEN '2001-2010' WHEN year > 2010 AND year <= 2020 THEN '2011-2020'
  WHEN year > 2020 THEN '2021-Present' END AS era FROM ({E.PROCESSED_CTE}))
SELECT era, count(*)::BIGINT AS entries, count(*) FILTER (WHERE pit_stop_count > 0)::BIGINT AS entries_with_stops,
  avg(pit_stop_count) AS mean_pit_stops,
  quantile_cont(pit_stop_count, 0.5) FILTER (WHERE pit_stop_count > 0) AS median_pit_stops
FROM p GROUP BY era
"""


def distinct_values(merged: DataFrame) -> DataFrame:
    """Selector lists: distinct driver names, race names and team names with entry counts."""
    kinds = F.array(
        F.struct(F.lit("driver").alias("kind"), C.full_name("forename", "surname").alias("value")),
        F.struct(F.lit("race").alias("kind"), F.col("raceName").alias("value")),
        F.struct(F.lit("team").alias("kind"), F.col("constructorName").alias("value")),
    )
    long = merged.select(F.inline(kinds)).where(F.col("value").isNotNull())
    return long.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("entries"))


def distinct_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Drivers, races and teams present in the merged history."""
    return distinct_values(E.merged_entries(_t(spark, root, "race_results", "races", "drivers", "constructors")))


DISTINCT_VALUES_SQL = f"""
WITH m AS ({E.MERGED_ENTRIES_SQL})
SELECT 'driver' AS kind, forename || ' ' || surname AS value, count(*)::BIGINT AS entries FROM m
  WHERE forename IS NOT NULL AND surname IS NOT NULL GROUP BY 2
UNION ALL SELECT 'race', raceName, count(*)::BIGINT FROM m WHERE raceName IS NOT NULL GROUP BY 2
UNION ALL SELECT 'team', constructorName, count(*)::BIGINT FROM m WHERE constructorName IS NOT NULL GROUP BY 2
"""


# --------------------------------------------------------------------------
# Imputation
# --------------------------------------------------------------------------

IMPUTE_MEDIAN_COLUMNS = ["temperature", "rainfall", "avg_pit_time", "total_pit_time"]


def impute_median_job(spark: SparkSession, root: str) -> DataFrame:
    """Processed entries with numeric gaps filled by exact whole-table medians."""
    p = _processed(spark, root)
    return impute(p, IMPUTE_MEDIAN_COLUMNS, "median").select("resultId", *IMPUTE_MEDIAN_COLUMNS)


IMPUTE_MEDIAN_SQL = f"""
WITH p AS ({E.PROCESSED_CTE})
SELECT resultId, {", ".join(f"coalesce({c}::DOUBLE, (SELECT median({c}::DOUBLE) FROM p)) AS {c}" for c in IMPUTE_MEDIAN_COLUMNS)}
FROM p
"""

IMPUTE_MEAN_COLUMNS = [
    "temperature", "rainfall", "Weather_Impact", "Driver_Consistency", "Constructor_Form", "Avg_Stint_Length",
]


def impute_mean_job(spark: SparkSession, root: str) -> DataFrame:
    """Feature gaps filled with whole-table means, as the win-model preparation does."""
    h = _history(spark, root)
    return impute(h, IMPUTE_MEAN_COLUMNS, "mean").select("resultId", *IMPUTE_MEAN_COLUMNS)


IMPUTE_MEAN_SQL = f"""
WITH h AS ({E.FEATURE_HISTORY_CTE})
SELECT resultId, {", ".join(f"coalesce({c}::DOUBLE, (SELECT avg({c}) FROM h)) AS {c}" for c in IMPUTE_MEAN_COLUMNS)}
FROM h
"""


# --------------------------------------------------------------------------
# Defaults for scoring requests
# --------------------------------------------------------------------------

DEFAULT_NUMERIC_COLUMNS = [
    "grid", "points", "laps", "pit_stop_count", "total_pit_time", "temperature",
    "Quali_Race_Delta", "Track_Difficulty", "Weather_Impact", "Driver_Consistency",
    "Constructor_Form", "Avg_Stint_Length",
]
DEFAULT_TEXT_COLUMNS = ["driverRef", "constructorName", "raceName"]


def column_defaults(df: DataFrame, numeric=DEFAULT_NUMERIC_COLUMNS, text=DEFAULT_TEXT_COLUMNS) -> DataFrame:
    """Default per feature column: exact median for numbers, most frequent text (ties to
    the smallest by code point, '' when none) for text."""
    medians = column_stats(df, numeric, "median")
    num_rows = df.sparkSession.createDataFrame(
        [(c, medians[c], None) for c in numeric], "column_name string, numeric_default double, text_default string"
    )
    if not text:
        return num_rows
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in text
    ]))).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row per (column, distinct value): bounded by the dimension sizes.
    best = W.last_n(counts, ["column_name"], [F.col("n").desc(), F.col("value").asc()], 1)
    names = df.sparkSession.createDataFrame([(c,) for c in text], "column_name string")
    text_rows = names.join(best, "column_name", "left").select(
        "column_name", F.lit(None).cast("double").alias("numeric_default"),
        F.coalesce("value", F.lit("")).alias("text_default"),
    )
    return num_rows.unionByName(text_rows)


def defaults_input(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, *E.ENTRY_TABLES, "circuits", "drivers", "constructors")
    hist = E.feature_history(t).select("resultId", *[c for c in DEFAULT_NUMERIC_COLUMNS if c not in ("grid", "points", "laps")])
    merged = E.merged_entries(t).select("resultId", "grid", "points", "laps", *DEFAULT_TEXT_COLUMNS)
    return merged.join(hist, "resultId")


def column_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    """Scoring-time defaults per feature column."""
    return column_defaults(defaults_input(spark, root))


def _column_defaults_sql() -> str:
    nums = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, median({c}::DOUBLE) AS numeric_default, NULL::VARCHAR AS text_default FROM d"
        for c in DEFAULT_NUMERIC_COLUMNS
    )
    texts = "\nUNION ALL\n".join(
        f"SELECT '{c}', NULL::DOUBLE, coalesce((SELECT {c} FROM d WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} ASC LIMIT 1), '') "
        for c in DEFAULT_TEXT_COLUMNS
    )
    return f"""
WITH m AS ({E.MERGED_ENTRIES_SQL}), h AS ({E.FEATURE_HISTORY_CTE}),
d AS (SELECT m.resultId, m.grid, m.points, m.laps, m.driverRef, m.constructorName, m.raceName,
  h.pit_stop_count, h.total_pit_time, h.temperature, h.Quali_Race_Delta, h.Track_Difficulty,
  h.Weather_Impact, h.Driver_Consistency, h.Constructor_Form, h.Avg_Stint_Length
  FROM m JOIN h ON m.resultId = h.resultId)
{nums}
UNION ALL
{texts}
"""


COLUMN_DEFAULTS_SQL = _column_defaults_sql()

SCENARIO_FORM_COLUMNS = ["rolling_3race_avg", "track_avg_position", "team_rolling_avg"]


def scenario_defaults(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Form inputs for position requests from history means, else global medians.

    rolling_3race_avg comes from the driver's mean, track_avg_position from the
    (driver, race) mean and team_rolling_avg from the team mean; a value still
    missing takes the exact whole-history median. Rounded to one decimal, half
    to even.
    """
    by_driver = history.groupBy("Driver").agg(F.avg("rolling_3race_avg").alias("_d"))
    by_track = history.groupBy("Driver", "raceName").agg(F.avg("track_avg_position").alias("_t"))
    by_team = history.groupBy("Team").agg(F.avg("team_rolling_avg").alias("_m"))
    med = column_stats(history, SCENARIO_FORM_COLUMNS, "median")
    r = requests.join(by_driver, "Driver", "left").join(by_track, ["Driver", "raceName"], "left").join(by_team, "Team", "left")

    def fill(c, src):
        return F.bround(F.coalesce(F.col(src), F.lit(med[c]).cast("double")), 1).alias(c)

    return r.select("resultId", fill("rolling_3race_avg", "_d"), fill("track_avg_position", "_t"), fill("team_rolling_avg", "_m"))


def scenario_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    """Filled form inputs for the latest season's entries as position requests."""
    t = _t(spark, root, "race_results", "races", "drivers", "constructors", "circuits", "weather")
    form = E.form_features(t)
    years = t["races"].select("raceId", "year")
    res = once(t["race_results"], "race_results", ["raceId"])
    with_year = form.join(res.join(years, "raceId").select("resultId", "year"), "resultId")
    latest = with_year.agg(F.max("year")).first()[0]
    return scenario_defaults(form, with_year.where(F.col("year") == latest).drop("year"))


SCENARIO_DEFAULTS_SQL = f"""
WITH f AS ({E.FORM_FEATURES_SQL}),
fy AS (SELECT f.*, ra.year FROM f JOIN {DISTINCT_RESULTS} r ON r.resultId = f.resultId JOIN races ra ON ra.raceId = r.raceId),
q AS (SELECT * FROM fy WHERE year = (SELECT max(year) FROM fy)),
d AS (SELECT Driver, avg(rolling_3race_avg) AS v FROM f GROUP BY Driver),
t AS (SELECT Driver, raceName, avg(track_avg_position) AS v FROM f GROUP BY Driver, raceName),
m AS (SELECT Team, avg(team_rolling_avg) AS v FROM f GROUP BY Team)
SELECT q.resultId,
  round_even(coalesce(d.v, (SELECT median(rolling_3race_avg) FROM f)), 1) AS rolling_3race_avg,
  round_even(coalesce(t.v, (SELECT median(track_avg_position) FROM f)), 1) AS track_avg_position,
  round_even(coalesce(m.v, (SELECT median(team_rolling_avg) FROM f)), 1) AS team_rolling_avg
FROM q LEFT JOIN d ON d.Driver = q.Driver LEFT JOIN t ON t.Driver = q.Driver AND t.raceName = q.raceName
LEFT JOIN m ON m.Team = q.Team
"""


# --------------------------------------------------------------------------
# Stints
# --------------------------------------------------------------------------

def stint_lengths(pit_stops: DataFrame) -> DataFrame:
    """Laps since the previous stop for every stop (the lap itself for the first)."""
    s = once(pit_stops, "pit_stops", ["lap", "milliseconds"])
    prev = W.previous_value(["raceId", "driverId"], ["stop", "lap", "milliseconds"], "lap")
    return s.select("raceId", "driverId", "stop", "lap", F.coalesce(F.col("lap") - prev, F.col("lap")).alias("stint"))


def stint_lengths_job(spark: SparkSession, root: str) -> DataFrame:
    """Stint length before every pit stop."""
    return stint_lengths(_t(spark, root, "pit_stops")["pit_stops"])


STINT_LENGTHS_SQL = """
SELECT raceId, driverId, stop, lap,
  coalesce(lap - lag(lap) OVER (PARTITION BY raceId, driverId ORDER BY stop, lap, milliseconds), lap) AS stint
FROM (SELECT DISTINCT * FROM pit_stops)
"""


def avg_stint_length(results: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Mean laps between stops per entry (laps when none), and laps / (stops + 1)."""
    per_entry = stint_lengths(pit_stops).groupBy("raceId", "driverId").agg(
        F.avg("stint").alias("_avg_stint"), F.count(F.lit(1)).alias("_stops")
    )
    r = once(results, "race_results", ["raceId", "driverId", "laps"]).join(per_entry, ["raceId", "driverId"], "left")
    stops = F.coalesce("_stops", F.lit(0)).cast("long")
    return r.select(
        "resultId", "raceId", "driverId", "laps", stops.alias("pit_stop_count"),
        F.coalesce(F.col("_avg_stint"), F.col("laps").cast("double")).alias("avg_stint_length"),
        C.stint_estimate("laps", stops).alias("stint_estimate"),
    )


def avg_stint_length_job(spark: SparkSession, root: str) -> DataFrame:
    """Average stint length of every entry by both definitions."""
    t = _t(spark, root, "race_results", "pit_stops")
    return avg_stint_length(t["race_results"], t["pit_stops"])


AVG_STINT_LENGTH_SQL = f"""
WITH s AS ({STINT_LENGTHS_SQL}),
g AS (SELECT raceId, driverId, avg(stint) AS a, count(*) AS c FROM s GROUP BY raceId, driverId)
SELECT r.resultId, r.raceId, r.driverId, r.laps, coalesce(g.c, 0)::BIGINT AS pit_stop_count,
  coalesce(g.a, r.laps::DOUBLE) AS avg_stint_length, r.laps / (coalesce(g.c, 0) + 1) AS stint_estimate
FROM {DISTINCT_RESULTS} r LEFT JOIN g ON g.raceId = r.raceId AND g.driverId = r.driverId
"""


# --------------------------------------------------------------------------
# Weather
# --------------------------------------------------------------------------

def weather_race_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Weather reduced to one row per race."""
    return E.race_weather(_t(spark, root, "weather")["weather"]).select(
        "Year", "event", "RoundNumber", "samples", "temperature", "track_temperature", "rainfall", "rain_share"
    )


WEATHER_RACE_SUMMARY_SQL = f"SELECT * FROM ({E.RACE_WEATHER_CTE})"


def weather_categories(race_weather: DataFrame) -> DataFrame:
    """Weather impact score, its right-closed category and the temperature band per race."""
    w = race_weather.withColumn("is_wet", C.wet_flag("rainfall"))
    w = w.withColumn("Weather_Impact", C.weather_impact("rainfall", "temperature", "is_wet"))
    return w.select(
        "Year", "event", "temperature", "rainfall", "is_wet", "Weather_Impact",
        C.weather_category("Weather_Impact", "right").alias("weather_category"),
        C.temp_category("temperature").alias("temp_category"),
    )


def weather_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Per race weather impact and categories."""
    return weather_categories(E.race_weather(_t(spark, root, "weather")["weather"]))


WEATHER_CATEGORIES_SQL = f"""
WITH w AS (SELECT Year, event, temperature, rainfall, CASE WHEN rainfall > 0 THEN 1 ELSE 0 END AS is_wet
  FROM ({E.RACE_WEATHER_CTE})),
s AS (SELECT *, 0.7 * rainfall + 0.3 * temperature * is_wet AS Weather_Impact FROM w)
SELECT Year, event, temperature, rainfall, is_wet, Weather_Impact,
  CASE WHEN Weather_Impact > -1 AND Weather_Impact <= 0 THEN 'Dry' WHEN Weather_Impact > 0 AND Weather_Impact <= 2 THEN 'Damp'
    WHEN Weather_Impact > 2 AND Weather_Impact <= 5 THEN 'Wet' WHEN Weather_Impact > 5 AND Weather_Impact <= 10 THEN 'Torrential' END AS weather_category,
  CASE WHEN temperature <= 15 THEN 'cold' WHEN temperature <= 25 THEN 'moderate' WHEN temperature > 25 THEN 'hot' END AS temp_category
FROM s
"""


def weather_clean(weather: DataFrame) -> DataFrame:
    """Conformed weather samples: parsed session time, median-filled temperature,
    wet flag and the round-to-month date."""
    w = once(weather, "weather", ["RoundNumber", "AirTemp", "Rainfall"])
    temp_median = column_stats(w, ["AirTemp"], "median")["AirTemp"]
    rain = F.when(F.col("Rainfall"), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return w.select(
        "Year", "RoundNumber", "event", "session", "Time",
        C.parse_duration_seconds("Time").alias("seconds"),
        F.coalesce(C.nan_to_null("AirTemp"), F.lit(temp_median).cast("double")).alias("temperature"),
        rain.alias("rainfall"),
        C.wet_flag(rain).alias("is_wet"),
        C.round_to_date("Year", "RoundNumber").alias("approx_date"),
    )


def weather_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """Conformed weather samples."""
    return weather_clean(_t(spark, root, "weather")["weather"])


WEATHER_CLEAN_SQL = r"""
WITH w AS (SELECT DISTINCT * FROM weather)
SELECT Year, RoundNumber, event, session, Time,
  CASE WHEN regexp_matches(Time, '^\s*(-?\d+) days? (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)\s*$') THEN
    regexp_extract(Time, '^\s*(-?\d+) days? (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)\s*$', 1)::DOUBLE * 86400
    + regexp_extract(Time, '^\s*(-?\d+) days? (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)\s*$', 2)::DOUBLE * 3600
    + regexp_extract(Time, '^\s*(-?\d+) days? (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)\s*$', 3)::DOUBLE * 60
    + regexp_extract(Time, '^\s*(-?\d+) days? (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)\s*$', 4)::DOUBLE END AS seconds,
  coalesce(AirTemp, (SELECT median(AirTemp) FROM w)) AS temperature,
  (CASE WHEN Rainfall THEN 1 ELSE 0 END)::INTEGER AS rainfall,
  (CASE WHEN Rainfall THEN 1 ELSE 0 END)::INTEGER AS is_wet,
  make_date(Year::INTEGER, ((RoundNumber + 2) % 12 + 1)::INTEGER, 1) AS approx_date
FROM w
"""
