"""Scoring jobs: who is racing, what a request needs, and ranked fields for
future races.

Scenarios and drivers are paired in one plan and scored by the stored
pipelines in one pass; ranks are computed per scenario, so each task ranks
one field rather than the whole table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import columns as C
from pitwall.operators.cleaning import column_stats
from pitwall.operators.relational import active_drivers, attach_names, expand_scenarios
from pitwall.plans import entries as E
from pitwall.plans import models as M
from pitwall.plans import profiles as PR
from pitwall.sources.tables import once, read_tables
from pitwall.store import materialize_for_fitting, output_path

# --------------------------------------------------------------------------
# Active drivers and presentation
# --------------------------------------------------------------------------


def active_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    """Drivers with a result in the latest season, and their entries in it."""
    t = read_tables(spark, root, ["race_results", "races", "drivers"])
    return active_drivers(t["race_results"], t["races"], t["drivers"])


ACTIVE_DRIVERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM race_results),
y AS (SELECT max(ra.year) AS y FROM races ra WHERE ra.raceId IN (SELECT raceId FROM r)),
a AS (SELECT r.driverId, count(*)::BIGINT AS entries FROM r JOIN races ra ON ra.raceId = r.raceId
  WHERE ra.year = (SELECT y FROM y) GROUP BY r.driverId)
SELECT a.driverId, d.driverRef, a.entries FROM a LEFT JOIN drivers d ON d.driverId = a.driverId
UNION ALL
SELECT driverId, driverRef, 0::BIGINT FROM drivers WHERE (SELECT y FROM y) IS NULL
"""


def format_predictions(preds: DataFrame, drivers: DataFrame) -> DataFrame:
    """Display name with fallback, positions rounded half to even, probability as
    percentage text and a Yes/No win label."""
    named = attach_names(preds, drivers)
    return named.select(
        "resultId", "name",
        C.round_half_even("predicted_position", 0).alias("position_0dp"),
        C.round_half_even("predicted_position", 2).alias("position_2dp"),
        C.percent_text("win_probability", 1).alias("probability_text"),
        C.yes_no(F.col("win_probability") >= 0.5).alias("win_label"),
    )


# --------------------------------------------------------------------------
# Aligning partial requests to the win model's inputs
# --------------------------------------------------------------------------

def standardizer_stats(rows: DataFrame, cols, fit_mask) -> dict[str, tuple[float | None, float]]:
    """Means and population deviations (0 replaced by 1) fitted where ``fit_mask`` holds."""
    fit = rows.where(fit_mask)
    r = fit.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        s = r[f"s_{c}"]
        out[c] = (r[f"m_{c}"], 1.0 if (s is None or s == 0) else s)
    return out


def align_features(requests: DataFrame, defaults: dict[str, float | None], stats, features=E.WIN_FEATURES,
                   key: str = "request_id") -> DataFrame:
    """Complete, ordered, scaled win-model rows from partial requests.

    Absent or NULL features take the column default; each feature is then
    scaled with the fitted mean and deviation; text inputs are dropped.
    """
    cols = []
    for c in features:
        given = F.col(c).cast("double") if c in requests.columns else F.lit(None).cast("double")
        value = F.coalesce(given, F.lit(defaults.get(c)).cast("double"))
        m, s = stats[c]
        cols.append(((value - F.lit(m)) / F.lit(s)).alias(f"scaled_{c}"))
    return requests.select(key, *cols)


def numeric_defaults(spark: SparkSession, root: str) -> dict[str, float | None]:
    """Scoring-time numeric defaults (exact medians) of the win features."""
    d = PR.column_defaults(PR.defaults_input(spark, root), numeric=PR.DEFAULT_NUMERIC_COLUMNS, text=[])
    return {r["column_name"]: r["numeric_default"] for r in d.collect()}


def win_standardizer(spark: SparkSession, root: str):
    """Scaler statistics of the win features fitted on the training split."""
    from pitwall.plans.splits import split_train_test

    t = read_tables(spark, root, [*E.ENTRY_TABLES, "circuits"])
    feats = E.enhanced_features(E.processed_entries(t), t["circuits"])
    split = split_train_test(feats)
    return standardizer_stats(split, E.WIN_FEATURES, F.col("split") == "train")


# --------------------------------------------------------------------------
# Scoring with stored pipelines
# --------------------------------------------------------------------------

def score_rows(model, rows: DataFrame, key: str = "resultId") -> DataFrame:
    """Win probability and predicted win flag for every input row."""
    return M.positive_probability(model.transform(rows)).select(key, "win_probability", "predicted_win")


def score_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every win-model row with the stored win pipeline, loaded afresh."""
    t = read_tables(spark, root, [*E.ENTRY_TABLES, "circuits"])
    rows = E.enhanced_features(E.processed_entries(t), t["circuits"])
    return score_rows(M.win_pipeline(spark, root), rows)


class NoRaceOnDate(ValueError):
    """Raised when the calendar has no race on the requested date; lists the dates it has."""


def score_by_date(model, calendar: DataFrame, date: str | None = None) -> DataFrame:
    """Score every calendar row on ``date`` (ISO text; default the latest date).

    An unparseable date is an error; a date without races raises with the
    available dates in ascending order.
    """
    import datetime

    if date is None:
        day = calendar.agg(F.max("race_date")).first()[0]
    else:
        try:
            day = datetime.date.fromisoformat(str(date).strip())
        except ValueError as err:
            raise ValueError(f"not a date: {date!r}") from err
    chosen = calendar.where(F.col("race_date") == F.lit(day))
    if day is None or chosen.limit(1).count() == 0:
        dates = [str(r[0]) for r in calendar.select("race_date").distinct().orderBy("race_date").collect()]
        raise NoRaceOnDate(f"no race on {day}; available dates: {', '.join(dates)}")
    scored = M.positive_probability(model.transform(chosen))
    return scored.select("raceId", "race_date", "win_probability", "predicted_win")


def predicted_winners(spark: SparkSession, root: str) -> DataFrame:
    """Distinct drivers whose held-out entries the stored win model predicts as wins."""
    model = M.win_pipeline(spark, root)
    test = M.win_training_rows(spark, root).where(F.col("split") == "test")
    wins = M.positive_probability(model.transform(test)).where(F.col("predicted_win") == 1)
    counted = wins.groupBy("driverId").agg(F.count(F.lit(1)).alias("predicted_wins"))
    refs = read_tables(spark, root, ["drivers"])["drivers"].select("driverId", "driverRef")
    return counted.join(refs, "driverId", "left").select("driverId", "driverRef", "predicted_wins")


def predicted_winners_job(spark: SparkSession, root: str) -> DataFrame:
    """Drivers predicted to win held-out races."""
    return predicted_winners(spark, root)


# --------------------------------------------------------------------------
# Field models for future-race scenarios
# --------------------------------------------------------------------------

# Inputs of the field position model: win features, driver pit and result
# history, and race conditions.
RACE_PACE = ["milliseconds", "rank"]
FIELD_PROFILE = [*E.WIN_FEATURES, "pit_stop_count", "total_pit_time", "points", "laps", *RACE_PACE]
FIELD_CONDITIONS = ["temperature", "rainfall", "is_wet", "circuitId", "year"]
FIELD_FEATURES = [*FIELD_PROFILE, *FIELD_CONDITIONS]

# Inputs of the scenario models that start every driver from a chosen grid slot.
SCENARIO_FEATURES = ["grid", "pit_stop_count", "total_pit_time", "temperature", "is_wet"]
DEFAULT_SCENARIO_TEMPERATURE = 25.0


def field_history(t: dict[str, DataFrame]) -> DataFrame:
    """Entry history with race time and the rank of the fastest lap, one row per result."""
    pace = once(t["race_results"], "race_results", RACE_PACE).select("resultId", *RACE_PACE)
    return E.feature_history(t).join(pace, "resultId", "left")


def train_field_models(spark: SparkSession, root: str, trees: int = 100) -> None:
    """Fit and store the position model used to rank fields, and the pair of
    scenario models (win and position from grid, pit and weather inputs).
    All are random forests fitted on training races."""
    rows = M.race_holdout(field_history(read_tables(spark, root, [*E.ENTRY_TABLES, "circuits"])))
    train = materialize_for_fitting(rows.where(F.col("split") == "train"))
    try:
        def forest(cls, label, feats):
            est = cls(featuresCol="features", labelCol=label, numTrees=trees, seed=M.SEED, **M.FOREST_EXECUTION)
            return Pipeline(stages=[*M.feature_stages(feats, scale=False), est]).fit(train)

        M.save_pipeline(forest(RandomForestRegressor, "positionOrder", FIELD_FEATURES), output_path(spark, root, "field_position_pipeline"))
        M.save_pipeline(forest(RandomForestClassifier, "win", SCENARIO_FEATURES), output_path(spark, root, "scenario_win_pipeline"))
        M.save_pipeline(forest(RandomForestRegressor, "positionOrder", SCENARIO_FEATURES), output_path(spark, root, "scenario_position_pipeline"))
    finally:
        train.unpersist()


def _field_model(spark, root, name):
    return M.stored_or_train(spark, root, name, train_field_models)


def _history_and_active(spark: SparkSession, root: str, history=E.feature_history):
    t = read_tables(spark, root, [*E.ENTRY_TABLES, "circuits", "drivers"])
    hist = history(t)
    active = active_drivers(t["race_results"], t["races"], t["drivers"]).select("driverId")
    latest = hist.agg(F.max("year")).first()[0]
    return t, hist, active, latest


def rank_field(spark: SparkSession, root: str, scenarios: DataFrame) -> DataFrame:
    """Rank all active drivers for every scenario by win probability and position.

    Each driver's inputs are medians over their last five entries (whole-history
    medians when missing); the driver's estimates override scenario values,
    which fill the race conditions. Both stored pipelines score each pair.
    """
    t, hist, active, latest = _history_and_active(spark, root, field_history)
    profile = PR.recent_profile(hist, FIELD_PROFILE)
    medians = column_stats(hist, FIELD_FEATURES, "median")
    drivers = active.join(profile, "driverId", "left")
    pairs = expand_scenarios(drivers, scenarios)
    inputs = {}
    for c in FIELD_FEATURES:
        cands = [F.col(c).cast("double")] if c in drivers.columns else []
        if c == "circuitId":
            cands.append(F.col("scenario_id").cast("double"))
        elif c == "year":
            cands.append(F.lit(latest).cast("double"))
        elif c in scenarios.columns:
            cands.append(F.col(c).cast("double"))
        cands.append(F.lit(medians.get(c)).cast("double"))
        inputs[c] = F.coalesce(*cands)
    pairs = pairs.select("scenario_id", "driverId", *[v.alias(k) for k, v in inputs.items()])
    win = M.positive_probability(M.win_pipeline(spark, root).transform(pairs)).select("scenario_id", "driverId", "win_probability", *FIELD_FEATURES)
    scored = _field_model(spark, root, "field_position_pipeline").transform(win)
    scored = scored.where(F.col("win_probability").isNotNull()).select(
        "scenario_id", "driverId", "win_probability", F.bround("prediction", 0).cast("long").alias("predicted_position")
    )
    named = attach_names(scored, t["drivers"])
    order = Window.partitionBy("scenario_id").orderBy(F.col("win_probability").desc(), F.col("predicted_position").asc(), F.col("driverId").asc())
    return named.select("scenario_id", "driverId", "name", "win_probability", "predicted_position",
                        F.row_number().over(order).alias("field_rank"))


def predict_scenario_winners(spark: SparkSession, root: str, scenarios: DataFrame, k: int = 3, grid: int = 1) -> DataFrame:
    """The likeliest winner and top contenders of every scenario when every active
    driver starts from the same grid slot.

    Drivers bring their recent pit profile (project defaults when unknown);
    the scenario brings the weather, with 25 degrees when it gives none.
    """
    t, hist, active, _ = _history_and_active(spark, root)
    pit = PR.recent_pit_profile(hist)
    pairs = expand_scenarios(active.join(pit, "driverId", "left"), scenarios)
    temp = F.coalesce(F.col("temperature").cast("double"), F.lit(DEFAULT_SCENARIO_TEMPERATURE)) if "temperature" in scenarios.columns else F.lit(DEFAULT_SCENARIO_TEMPERATURE)
    wet = F.coalesce(F.col("is_wet").cast("double"), F.lit(0.0)) if "is_wet" in scenarios.columns else F.lit(0.0)
    pairs = pairs.select(
        "scenario_id", "driverId", F.lit(float(grid)).alias("grid"),
        F.coalesce("mean_pit_stops", F.lit(PR.DEFAULT_PIT_STOPS)).alias("pit_stop_count"),
        F.coalesce("mean_pit_time", F.lit(PR.DEFAULT_PIT_TIME)).alias("total_pit_time"),
        temp.alias("temperature"), wet.alias("is_wet"),
    )
    win = M.positive_probability(_field_model(spark, root, "scenario_win_pipeline").transform(pairs)).select(
        "scenario_id", "driverId", "win_probability", *SCENARIO_FEATURES
    )
    scored = _field_model(spark, root, "scenario_position_pipeline").transform(win).select(
        "scenario_id", "driverId", "win_probability", F.col("prediction").alias("predicted_position")
    )
    order = Window.partitionBy("scenario_id").orderBy(F.col("win_probability").desc(), F.col("predicted_position").asc(), F.col("driverId").asc())
    top = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    named = attach_names(top, t["drivers"])
    return named.select("scenario_id", F.col("place").cast("int"), "driverId", "name", "win_probability", "predicted_position")
