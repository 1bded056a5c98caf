"""Past races replayed: would a model that knew only earlier races have picked the winner?

Races are tested in blocks, in the order they were held. For each block a
classifier is fitted on all earlier races and names one driver per race.
Everything it sees was known before the start: the grid and the entries' form
in earlier races.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.windows import split_window
from pitwall.plans import models as M
from pitwall.plans.splits import race_numbers, time_series_folds
from pitwall.sources.tables import once, read_tables
from pitwall.store import materialize

#: Earlier races that form looks back on.
FORM_RACES = 5
#: Means over earlier races, for the driver and for the team.
FORM = ["finish", "won", "podium"]
FEATURES = ["grid_slot", "front_row", *[f"{who}_{c}" for who in ("driver", "team") for c in FORM]]


def _with_form(rows: DataFrame, key: str, who: str) -> DataFrame:
    """Add the means of FORM over the key's previous races; rows hold one race of the key each."""
    def mean(c):
        return lambda w: F.avg(c).over(w.rowsBetween(-FORM_RACES, -1))

    return split_window(rows, [key], ["date", "raceId"], "season", {f"{who}_{c}": (mean(c), "back") for c in FORM}, before=FORM_RACES)


def race_entrants(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per driver and race with what was known before the start, and whether the driver won.

    A driver with several entries in a race is one entrant, who starts from the
    best slot. Starters from the pit lane stand behind the grid. Form is taken
    per race, so no entry of the same race counts in it.
    """
    res = once(results, "race_results", ["raceId", "driverId", "constructorId", "grid", "positionOrder"])
    res = res.join(races.select("raceId", "date", F.year("date").alias("season")), "raceId")
    place = F.col("positionOrder")
    outcome = [
        F.avg(place).alias("finish"), F.max(F.when(place == 1, 1.0).otherwise(0.0)).alias("won"),
        F.max(F.when(place <= 3, 1.0).otherwise(0.0)).alias("podium"),
    ]
    race = ["raceId", "date", "season"]
    drivers = res.groupBy(*race, "driverId").agg(
        *outcome, F.min(F.when(F.col("grid") > 0, F.col("grid"))).alias("grid"), F.min_by("constructorId", "resultId").alias("constructorId")
    )
    teams = _with_form(res.groupBy(*race, "constructorId").agg(*outcome), "constructorId", "team")
    drivers = _with_form(drivers, "driverId", "driver").withColumnRenamed("won", "_won")
    behind = F.count(F.lit(1)).over(Window.partitionBy("raceId")) + 1
    return drivers.join(teams.select("raceId", "constructorId", *[f"team_{c}" for c in FORM]), ["raceId", "constructorId"]).select(
        "raceId", "driverId", F.coalesce("grid", behind).cast("double").alias("grid_slot"),
        F.when(F.col("grid") <= 2, 1.0).otherwise(0.0).alias("front_row"), *FEATURES[2:], F.col("_won").cast("int").alias("win"),
    )


def winner_classifier(trees: int = 60, depth: int = 6) -> Pipeline:
    """A forest behind the feature steps; both are fitted on the same rows."""
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="win", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=M.SEED, **M.FOREST_EXECUTION
    )
    return Pipeline(stages=[*M.feature_stages(FEATURES, scale=False), forest])


def winner_picks(results: DataFrame, races: DataFrame, folds: int = 5, classifier: Pipeline | None = None) -> DataFrame:
    """The driver picked for each test race: ``fold, raceId, driverId, win_probability``."""
    classifier = classifier or winner_classifier()
    plan = materialize(time_series_folds(race_numbers(results, races), folds))
    entrants = race_entrants(results, races)
    # Rows are dealt out and sorted by race, so what a forest draws for the earlier
    # races does not depend on the later ones.
    parts = results.sparkSession.sparkContext.defaultParallelism
    entrants = materialize(entrants.repartition(parts, "raceId").sortWithinPartitions("raceId", "driverId"))
    picks = []
    for fold in range(folds):
        own = plan.where(F.col("fold") == fold)
        train = entrants.join(own.where("role = 'train'").select("raceId"), "raceId", "left_semi")
        if train.where("win = 1").isEmpty():
            continue
        test = entrants.join(own.where("role = 'test'").select("raceId", "fold"), "raceId")
        scored = M.positive_probability(classifier.fit(train).transform(test))
        best = F.max(F.struct("win_probability", (-F.col("driverId")).alias("less")))
        picks.append(scored.groupBy("fold", "raceId").agg(best.alias("best")))
    if not picks:
        return results.sparkSession.createDataFrame([], "fold int, raceId bigint, driverId bigint, win_probability double")
    return reduce(DataFrame.unionByName, picks).select("fold", "raceId", (-F.col("best.less")).alias("driverId"), "best.win_probability")


def winner_backtest(results: DataFrame, races: DataFrame, folds: int = 5, classifier: Pipeline | None = None) -> DataFrame:
    """Picks of the model with whether they won, and whether the driver on pole did."""
    winners = once(results, "race_results", ["raceId", "driverId", "grid", "positionOrder"]).where("positionOrder = 1")
    # A race has one winner, or a few where a drive was shared.
    won = winners.groupBy("raceId").agg(F.collect_set("driverId").alias("_winners"), F.max(F.col("grid") == 1).alias("_pole"))
    return winner_picks(results, races, folds, classifier).join(won, "raceId", "left").select(
        "fold", "raceId", "driverId", "win_probability",
        F.coalesce(F.array_contains("_winners", F.col("driverId")), F.lit(False)).alias("pick_won"), F.coalesce("_pole", F.lit(False)).alias("pole_won"),
    )


def winner_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay past races and compare the model's picks with backing the driver on pole."""
    t = read_tables(spark, root, ["race_results", "races"])
    return winner_backtest(t["race_results"], t["races"])
