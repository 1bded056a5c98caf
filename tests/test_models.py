"""Model invariants: probabilities, comparison, importances, reloads, errors and folds."""

import pytest
from pyspark.sql import functions as F

from pitwall.plans import models as M
from pitwall.plans import scoring as S


@pytest.fixture(scope="module")
def comparison(spark, sf001):
    return M.train_win_classifiers_job(spark, sf001).collect()


def test_win_classifier_comparison(comparison):
    assert sorted(r.model for r in comparison) == ["boosted", "forest", "logistic"]
    assert sum(r.is_best for r in comparison) == 1
    for r in comparison:
        assert 0.5 < r.roc_auc <= 1.0
    best = max(comparison, key=lambda r: (r.roc_auc, -["logistic", "forest", "boosted"].index(r.model)))
    assert best.is_best


def test_scoring_reloads_same_values(spark, sf001, comparison):
    a = S.score_rows_job(spark, sf001)
    rows = a.collect()
    again = {r.resultId: (r.win_probability, r.predicted_win) for r in S.score_rows_job(spark, sf001).collect()}
    assert len(rows) == len(again)
    for r in rows:
        assert 0.0 <= r.win_probability <= 1.0
        assert r.predicted_win == (1 if r.win_probability > 0.5 else 0) or abs(r.win_probability - 0.5) < 1e-12
        assert again[r.resultId] == (r.win_probability, r.predicted_win)


def test_feature_importance_sums_to_one(spark, sf001, comparison):
    rows = M.feature_importance_job(spark, sf001).collect()
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert sorted(r.feature for r in rows) == sorted(M.E.WIN_FEATURES)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.importance >= 0 for r in rows)


def test_predicted_winners_come_from_test_rows(spark, sf001, comparison):
    test_drivers = {r.driverId for r in M.win_training_rows(spark, sf001).where(F.col("split") == "test").select("driverId").collect()}
    for r in S.predicted_winners_job(spark, sf001).collect():
        assert r.driverId in test_drivers and r.predicted_wins >= 1


@pytest.mark.parametrize("which", ["sf001", "sf01"])
def test_position_regressor_beats_mean(spark, request, which):
    root = request.getfixturevalue(which)
    r = M.train_position_regressor_job(spark, root).first()
    assert r.test_rows > 0 and r.mae >= 0 and r.mse >= r.mae ** 2 - 1e-9
    t = M.read_tables(spark, root, ["race_results", "races", "drivers", "constructors", "circuits", "weather"])
    rows = M._position_rows(t)
    mean = rows.where(F.col("split") != "test").agg(F.avg("positionOrder")).first()[0]
    base = rows.where(F.col("split") == "test").agg(F.avg(F.abs(F.col("positionOrder") - F.lit(mean)))).first()[0]
    assert r.mae < base


def test_next_position_predictions_in_label_range(spark, sf001):
    r = M.train_next_position_regressor_job(spark, sf001).first()
    assert r.test_rows > 0 and r.mae >= 0 and r.mse >= r.mae ** 2 - 1e-9
    model = M.load_pipeline(M.output_path(spark, sf001, "next_position_pipeline"))
    rows, races = M._next_rows(spark, sf001)
    split = M.last_races_split(rows, races, 0.2)
    lo, hi = split.where("split = 'train'").agg(F.min("next_position"), F.max("next_position")).first()
    p = model.transform(split.where("split = 'test'")).agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p[0] and p[1] <= hi


def test_walk_forward_windows_grow(spark, sf001):
    rows = sorted(M.walk_forward_validate_job(spark, sf001).collect(), key=lambda r: r.fold)
    assert [r.fold for r in rows] == [0, 1, 2, 3, 4]
    assert all(a.train_races < b.train_races for a, b in zip(rows, rows[1:]))
    assert all(r.mae >= 0 and r.test_rows > 0 for r in rows)


def test_pre_race_classifiers_compare(spark, sf001):
    rows = M.train_pre_race_win_classifiers_job(spark, sf001).collect()
    assert sorted(r.model for r in rows) == ["boosted", "forest", "logistic"]
    assert sum(r.is_best for r in rows) == 1
    assert all(r.roc_auc is None or 0.0 <= r.roc_auc <= 1.0 for r in rows)


def test_assembled_vector_width_and_centring(spark, sf001):
    out = M.assemble_features_job(spark, sf001).toPandas()
    t = M.read_tables(spark, sf001, ["race_results", "races", "drivers", "constructors", "circuits", "weather"])
    rows = M._position_rows(t).toPandas()
    fit = rows[rows.split != "test"]
    width = len(M.POSITION_NUMERIC) + sum(fit[c].dropna().nunique() for c in M.POSITION_CATEGORICAL)
    assert set(out.n_features) == {width}
    train = out[out.split != "test"]
    import numpy as np

    numeric = np.array([f[: len(M.POSITION_NUMERIC)] for f in train.features])
    assert np.allclose(numeric.mean(axis=0), 0.0, atol=1e-9)
    onehot = np.array([f[len(M.POSITION_NUMERIC):] for f in train.features])
    assert set(np.unique(onehot)) <= {0.0, 1.0}
    assert (onehot.sum(axis=1) <= len(M.POSITION_CATEGORICAL)).all()


def test_unseen_category_encodes_as_zeros(spark):
    from pyspark.ml import Pipeline

    train = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "c")], "x double, team string")
    apply = spark.createDataFrame([(1.0, "c"), (1.0, "zz"), (1.0, None)], "x double, team string")
    model = Pipeline(stages=M.feature_stages(["x"], ["team"], scale=False)).fit(train)
    vecs = [list(r.features.toArray()) for r in model.transform(apply).collect()]
    assert vecs == [[1.0, 0.0, 0.0, 1.0], [1.0, 0.0, 0.0, 0.0], [1.0, 0.0, 0.0, 0.0]]


@pytest.fixture(scope="module")
def entries_of_many_drivers(spark):
    """Made-up entries of 300 drivers, each of whom finishes around a place of their own."""
    driver, race = F.col("id") % 300, F.floor(F.col("id") / 300)
    numbers = [((F.col("id") * (i + 3)) % 17).cast("double").alias(c) for i, c in enumerate(M.NEXT_NUMERIC)]
    place = (driver * 7 % 20 + race % 2 + 1).cast("double")
    return spark.range(3000).select(driver.alias("driverId"), race.alias("raceId"), (driver % 10).alias("constructorId"),
                                    (race % 4).alias("circuitId"), *numbers, place.alias("next_position")).persist()


def test_forest_input_does_not_widen_with_drivers(entries_of_many_drivers):
    rows = entries_of_many_drivers
    widths, codes = set(), set()
    for drivers in (20, 300):
        model = M.fit_next_position(rows.where(F.col("driverId") < drivers), trees=2, depth=3)
        found = model.transform(rows.where(F.col("driverId") < drivers)).select("driverId", "driver_features").distinct().collect()
        widths.add(model.stages[-1].numFeatures)
        codes = {(r.driverId, tuple(r.driver_features.toArray()[-M.CODE_DIGITS:])) for r in found}
    assert widths == {len(M.NEXT_NUMERIC) + 10 + 4 + 1 + M.CODE_DIGITS}
    assert len(codes) == len({code for _, code in codes}) == 300


def test_validation_folds_are_fitted_together_in_few_tasks(spark, entries_of_many_drivers, monkeypatch):
    import threading

    races = spark.range(10).select(F.col("id").alias("raceId"), F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("date"))
    together, fit, tasks = threading.Barrier(4), M.fit_next_position, []

    def wait_and_fit(train):
        together.wait(timeout=60)
        tasks.append(train.rdd.getNumPartitions())
        return fit(train, trees=2, depth=2)

    monkeypatch.setattr(M, "_next_rows", lambda *_: (entries_of_many_drivers.repartition(4), races))
    monkeypatch.setattr(M, "fit_next_position", wait_and_fit)
    rows = M.walk_forward_validate(spark, "made-up", folds=4).collect()
    assert [(r.fold, r.train_races, r.test_races, r.train_rows, r.test_rows) for r in rows] == [
        (i, 2 + 2 * i, 2, 600 + 600 * i, 600) for i in range(4)
    ]
    assert tasks == [1, 1, 1, 1]
