"""Model training, evaluation and storage with Spark ML.

Every model is one ``Pipeline``: a cast of the inputs to double (NaN as
missing), a median imputer, the feature assembler, scaling and one-hot
steps, and the estimator. The pipeline is fitted on training rows only and
stored whole, so a scoring job loads exactly the steps the model was
trained with. Splits are by race, so no race contributes to both sides.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import unit_hash
from pitwall.operators.ml_steps import CategoryMean, MedianImputer
from pitwall.operators.ordering import global_rank, hash_bucket, number_by_date
from pitwall.plans import entries as E
from pitwall.plans import evaluation as V
from pitwall.sources.tables import once, read_tables, write_table
from pitwall.store import materialize, materialize_for_fitting, output_path

SEED = 42

# Execution settings of deep forests: larger node batches per pass over the
# data and cached node positions. They change the work, not the model.
FOREST_EXECUTION = {"maxMemoryInMB": 1024, "cacheNodeIds": True}
# Rows that one task of a forest takes when several forests are fitted at the same time.
FOREST_TASK_ROWS = 50_000

# --------------------------------------------------------------------------
# Pipelines
# --------------------------------------------------------------------------


def _num(c: str) -> str:
    return f"{c}__num"


def _imp(c: str) -> str:
    return f"{c}__imp"


def _onehot(c: str) -> str:
    return f"{c}__onehot"


def feature_stages(numeric: Sequence[str], categorical: Sequence[str] = (), scale: bool = True) -> list:
    """Stages turning raw columns into a ``features`` vector.

    Numbers are cast to double (NaN becomes missing), filled with training
    medians and optionally standardized; text categories get one slot per
    training value, and unseen or NULL values encode as all zeros.
    """
    casts = ", ".join(f"nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)) AS `{_num(c)}`" for c in numeric)
    cats = "".join(f", CAST(`{c}` AS STRING) AS `{c}__txt`" for c in categorical)
    stages: list = [SQLTransformer(statement=f"SELECT *, {casts}{cats} FROM __THIS__")]
    stages.append(MedianImputer(inputCols=[_num(c) for c in numeric], outputCols=[_imp(c) for c in numeric]))
    numeric_vec = VectorAssembler(inputCols=[_imp(c) for c in numeric], outputCol="numeric_features", handleInvalid="keep")
    stages.append(numeric_vec)
    num_out = "numeric_features"
    if scale:
        stages.append(StandardScaler(inputCol="numeric_features", outputCol="scaled_numeric", withMean=True, withStd=True))
        num_out = "scaled_numeric"
    onehots = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=f"{c}__txt", outputCol=f"{c}__idx", handleInvalid="keep", stringOrderType="alphabetAsc"))
        # Unseen and NULL values get the indexer's extra last index; dropping the
        # last slot encodes them as all zeros.
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=_onehot(c), dropLast=True))
        onehots.append(_onehot(c))
    stages.append(VectorAssembler(inputCols=[num_out, *onehots], outputCol="features", handleInvalid="keep"))
    return stages


def save_pipeline(model: PipelineModel, path: str) -> None:
    """Store a fitted pipeline, replacing an earlier one."""
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    """Load a stored pipeline."""
    return PipelineModel.load(path)


def positive_probability(df: DataFrame) -> DataFrame:
    """Add win_probability (class-1 probability) and predicted_win to scored rows."""
    return df.withColumns({
        "win_probability": vector_to_array(F.col("probability"))[1],
        "predicted_win": F.col("prediction").cast("int"),
    })


def slot_names(model: PipelineModel, sample: DataFrame) -> list[str]:
    """Names of the slots of the ``features`` vector: a numeric input keeps its
    column name, a one-hot slot is column name, '_' and the category value."""
    numeric = []
    for st in model.stages:
        if isinstance(st, VectorAssembler) and st.getOutputCol() == "numeric_features":
            numeric = [c.replace("__imp", "") for c in st.getInputCols()]
    scored = model.transform(sample.limit(0))
    meta = scored.schema["features"].metadata.get("ml_attr", {})
    attrs = []
    for group in meta.get("attrs", {}).values():
        attrs.extend(group)
    names = [f"slot_{i}" for i in range(meta.get("num_attrs", len(attrs)))]
    for a in attrs:
        names[a["idx"]] = a.get("name", names[a["idx"]])
    clean = []
    for i, n in enumerate(names):
        if i < len(numeric):
            clean.append(numeric[i])
        else:
            clean.append(n.replace("__onehot_", "_"))
    return clean


# --------------------------------------------------------------------------
# Win classifiers
# --------------------------------------------------------------------------

def race_holdout(df: DataFrame, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Mark entries of the ceil(share x races) races with the largest raceId hash as 'test'.

    Races are ranked by hash within hash buckets, so no single task ranks
    the whole calendar.
    """
    races = df.select("raceId").distinct().withColumn("_h", unit_hash("raceId", seed))
    n = races.count()
    k = int(math.ceil(round(test_share * n, 9)))
    ranked = global_rank(races, [F.col("_h").desc(), F.col("raceId").desc()], hash_bucket(F.col("_h"), 6, True), "_r")
    marks = ranked.select("raceId", F.when(F.col("_r") <= k, "test").otherwise("train").alias("split"))
    return df.join(marks, "raceId")


def win_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Win-model rows: the seven pre-race features, the label and the race split."""
    t = read_tables(spark, root, [*E.ENTRY_TABLES, "circuits"])
    rows = E.win_feature_entries(E.processed_entries(t), t["circuits"]).select("resultId", "raceId", "driverId", *E.WIN_FEATURES, "win")
    return materialize_for_fitting(race_holdout(rows))


def _class_weights(train: DataFrame) -> tuple[float, float, float]:
    c = {r["win"]: r["count"] for r in train.groupBy("win").count().collect()}
    n0, n1 = c.get(0, 0), c.get(1, 0)
    n = n0 + n1
    w0 = n / (2.0 * n0) if n0 else 1.0
    w1 = n / (2.0 * n1) if n1 else 1.0
    pos = (n0 / n1) if n1 else 1.0
    return w0, w1, pos


def with_class_weights(train: DataFrame) -> DataFrame:
    """Training rows with the two weight columns the classifiers fit with:
    balanced (total / (2 x class count)) and positive (negatives / positives
    for winners, 1 otherwise). Weights are used when fitting only, so they are
    not part of the stored pipeline."""
    w0, w1, pos = _class_weights(train)
    return train.withColumns({
        "balanced_weight": F.when(F.col("win") == 1, F.lit(w1)).otherwise(F.lit(w0)),
        "positive_weight": F.when(F.col("win") == 1, F.lit(pos)).otherwise(F.lit(1.0)),
    })


def win_classifiers(train: DataFrame, trees: int = 100, boost_rounds: int = 150, forest_depth: int = 20) -> dict[str, Pipeline]:
    """The three win classifiers, each behind the same feature steps.

    Logistic regression: at most 1000 iterations, class-balanced weights and
    an L2 penalty equal to one unit per total weight. Random forest: 100
    trees of at most ``forest_depth`` levels (Spark allows 30). Boosted trees: 150 rounds of depth 6 at step 0.1 with positives
    weighted by negatives / positives. Fit them on ``with_class_weights`` rows.
    """
    total_weight = train.count()
    stages = feature_stages(E.WIN_FEATURES)
    logistic = LogisticRegression(
        featuresCol="features", labelCol="win", weightCol="balanced_weight", maxIter=1000,
        regParam=1.0 / max(total_weight, 1), elasticNetParam=0.0, standardization=False,
    )
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="win", numTrees=trees, maxDepth=forest_depth,
        featureSubsetStrategy="sqrt", seed=SEED, **FOREST_EXECUTION,
    )
    boosted = GBTClassifier(
        featuresCol="features", labelCol="win", weightCol="positive_weight", maxIter=boost_rounds,
        maxDepth=6, stepSize=0.1, seed=SEED,
    )
    return {
        "logistic": Pipeline(stages=[*stages, logistic]),
        "forest": Pipeline(stages=[*stages, forest]),
        "boosted": Pipeline(stages=[*stages, boosted]),
    }


def fit_win_classifiers(train: DataFrame) -> dict[str, PipelineModel]:
    """The fitted win classifiers. Their common feature steps are fitted once, and the
    classifiers at the same time: boosting runs many short jobs that leave most cores idle."""
    pipelines = win_classifiers(train)
    steps = Pipeline(stages=next(iter(pipelines.values())).getStages()[:-1]).fit(train)
    prepared = steps.transform(train)

    def fit(pipeline: Pipeline) -> PipelineModel:
        return PipelineModel([*steps.stages, pipeline.getStages()[-1].fit(prepared)])

    with ThreadPoolExecutor(len(pipelines)) as pool:
        return dict(zip(pipelines, pool.map(inheritable_thread_target(train.sparkSession)(fit), pipelines.values()), strict=True))


def compare_and_store(spark: SparkSession, root: str, rows: DataFrame, prefix: str) -> DataFrame:
    """Fit the three win classifiers on the training races of ``rows``, compare
    them by held-out ROC AUC, and store under ``prefix``: the best pipeline,
    the forest pipeline, the comparison table and the forest's importances."""
    rows = rows.persist()
    try:
        train = with_class_weights(rows.where(F.col("split") == "train"))
        test = rows.where(F.col("split") == "test")
        fitted = fit_win_classifiers(train)
        scored = {
            name: positive_probability(m.transform(test)).select(F.col("win").alias("label"), F.col("win_probability").alias("score"))
            for name, m in fitted.items()
        }
        comparison = V.compare_models(scored)
        comp_path = output_path(spark, root, f"{prefix}_model_comparison")
        write_table(comparison, comp_path)
        stored = spark.read.parquet(comp_path)
        best = stored.where("is_best").first()["model"]
        save_pipeline(fitted[best], output_path(spark, root, f"{prefix}_pipeline"))
        save_pipeline(fitted["forest"], output_path(spark, root, f"{prefix}_forest_pipeline"))
        write_table(feature_importance_table(fitted["forest"], train), output_path(spark, root, f"{prefix}_feature_importance"))
        return stored
    finally:
        rows.unpersist()


def train_win_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Fit the three win classifiers on training races, compare them by held-out
    ROC AUC, store the best as the scoring pipeline, the forest for feature
    importance, the comparison table and the forest's importance table."""
    return compare_and_store(spark, root, win_training_rows(spark, root), "win")


def pre_race_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Pre-race win features, the label and the race split."""
    t = read_tables(spark, root, [*E.ENTRY_TABLES, "circuits"])
    rows = E.pre_race_win_features(E.processed_entries(E.with_qualifying_weather(t)), t["circuits"], keep=("raceId", "driverId"))
    return materialize_for_fitting(race_holdout(rows))


def train_pre_race_win_classifiers_job(spark: SparkSession, root: str) -> DataFrame:
    """The win-classifier comparison on features known before each race; the
    best model is stored as the pre-race scoring pipeline."""
    return compare_and_store(spark, root, pre_race_training_rows(spark, root), "pre_race_win")


def train_win_classifiers_job(spark: SparkSession, root: str) -> DataFrame:
    """Train, compare and store the win classifiers; return the comparison."""
    return train_win_classifiers(spark, root)


_TRAINING = threading.Lock()


def _is_missing(err: Exception) -> bool:
    text = str(err)
    return any(m in text for m in ("does not exist", "PATH_NOT_FOUND", "No such file", "InvalidInputException"))


def stored_or_train(spark: SparkSession, root: str, name: str, train) -> PipelineModel:
    """Load a stored pipeline; when it is not stored yet, run its training job once.

    Jobs started from several threads of one application wait for a single
    training run instead of each fitting and writing the same model.
    """
    path = output_path(spark, root, name)
    try:
        return load_pipeline(path)
    except Exception as err:
        if not _is_missing(err):
            raise
    with _TRAINING:
        try:
            return load_pipeline(path)
        except Exception as err:
            if not _is_missing(err):
                raise
        train(spark, root)
    return load_pipeline(path)


def win_pipeline(spark: SparkSession, root: str) -> PipelineModel:
    """The stored best win pipeline, trained first if it is not stored yet."""
    return stored_or_train(spark, root, "win_pipeline", train_win_classifiers)


def win_forest_pipeline(spark: SparkSession, root: str) -> PipelineModel:
    """The stored forest win pipeline, trained first if it is not stored yet."""
    return stored_or_train(spark, root, "win_forest_pipeline", train_win_classifiers)


def feature_importance_table(model: PipelineModel, sample: DataFrame) -> DataFrame:
    """Rank, slot name and normalized impurity importance of a fitted tree model."""
    spark = sample.sparkSession
    names = slot_names(model, sample)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(n, float(v)) for n, v in zip(names, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    # One row per feature slot: bounded by the model's input width.
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return df.select(rank.alias("rank"), "feature", "importance")


def feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    """Importances of the stored forest win classifier, largest first."""
    win_forest_pipeline(spark, root)
    return spark.read.parquet(output_path(spark, root, "win_feature_importance"))


# --------------------------------------------------------------------------
# Finishing-position regressors
# --------------------------------------------------------------------------

POSITION_NUMERIC = [
    "grid", "rolling_3race_avg", "track_avg_position", "season_progress", "team_rolling_avg",
    "weather_temp", "weather_rainfall",
]
POSITION_CATEGORICAL = ["Driver", "raceName", "Team"]


def last_races_split(df: DataFrame, races: DataFrame, test_share: float = 0.2, valid_share: float = 0.0) -> DataFrame:
    """Mark rows of the last ``test_share`` of races by (date, raceId) as 'test'; optionally
    the last ``valid_share`` of the remaining races as 'valid'."""
    present = races.select("raceId", "date").join(df.select("raceId").distinct(), "raceId", "left_semi")
    n = present.count()
    n_train = int(math.floor(round((1 - test_share) * n, 9)))
    n_valid = int(math.floor(round(valid_share * n_train, 9)))
    if valid_share > 0 and n_train >= 2:
        n_valid = max(1, n_valid)
    n_fit = n_train - n_valid
    num = number_by_date(present, name="_k").withColumn("_k", F.col("_k") + 1)
    role = F.when(F.col("_k") > n_train, "test").when(F.col("_k") > n_fit, "valid").otherwise("train")
    return df.join(num.select("raceId", role.alias("split")), "raceId")


def assemble_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Fitted model input for finishing-position models: scaled numbers, then one-hot
    slots, fitted on the earlier 80% of races; one vector (as an array) per entry."""
    t = read_tables(spark, root, ["race_results", "races", "drivers", "constructors", "circuits", "weather"])
    rows = _position_rows(t)
    model = Pipeline(stages=feature_stages(POSITION_NUMERIC, POSITION_CATEGORICAL)).fit(rows.where(F.col("split") != "test"))
    out = model.transform(rows)
    return out.select("resultId", "split", F.size(vector_to_array("features")).alias("n_features"), vector_to_array("features").alias("features"))


def _position_rows(t: dict[str, DataFrame]) -> DataFrame:
    form = E.form_features(t)
    res = once(t["race_results"], "race_results", ["raceId"]).select("resultId", "raceId")
    return materialize_for_fitting(last_races_split(materialize(form.join(res, "resultId")), t["races"], 0.2, 0.1))


def train_position_regressor(spark: SparkSession, root: str, rounds: int = 200) -> DataFrame:
    """Boosted-tree regressor of finishing position on point-in-time form features.

    Feature steps are fitted on training races; the latest tenth of them is a
    validation slice that stops boosting early. Reports held-out errors and
    stores the fitted pipeline.
    """
    t = read_tables(spark, root, ["race_results", "races", "drivers", "constructors", "circuits", "weather"])
    rows = _position_rows(t).withColumn("is_valid", F.col("split") == "valid").persist()
    try:
        fit_rows = rows.where(F.col("split") != "test")
        # A leaf averages at least ten results, and a split chooses among a third of
        # the inputs, which errs least on the validation races. Boosting stops once a
        # round improves their error by less than 0.1%.
        gbt = GBTRegressor(
            featuresCol="features", labelCol="positionOrder", maxIter=rounds, maxDepth=5, stepSize=0.1,
            lossType="squared", minInstancesPerNode=10, featureSubsetStrategy="onethird", validationTol=0.001, seed=SEED,
        )
        if fit_rows.where("is_valid").limit(1).count() > 0:
            gbt.setValidationIndicatorCol("is_valid")
        model = Pipeline(stages=[*feature_stages(POSITION_NUMERIC, POSITION_CATEGORICAL), gbt]).fit(fit_rows)
        save_pipeline(model, output_path(spark, root, "position_pipeline"))
        scored = model.transform(rows.where(F.col("split") == "test"))
        m = V.regression_metrics(scored, "positionOrder", "prediction")
        return m.select(F.col("n").alias("test_rows"), "mae", "mse", "r2")
    finally:
        rows.unpersist()


def train_position_regressor_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and store the finishing-position regressor; report held-out errors."""
    return train_position_regressor(spark, root)


NEXT_NUMERIC = ["grid", "rolling_3race_avg", "track_avg_position", "season_progress", "team_rolling_avg"]
NEXT_CATEGORICAL = ["constructorId", "circuitId"]
# Digits of a driver's code are below this, so a tree can cut between any two of them.
CODE_BASE = 32
CODE_DIGITS = 4
FOLD = "mean_fold"


def driver_stages(label: str) -> list:
    """Stages describing the driver in five numbers, however many drivers there are.

    Trees hold every slot of every row, so one slot per driver would make their
    work grow with entries times drivers. The numbers are the driver's mean
    label in other races and the digits of a code that no other driver has.
    """
    digits = [f"CAST(floor(driverId__idx / {CODE_BASE**i}) {f'% {CODE_BASE}' if i < CODE_DIGITS - 1 else ''} AS DOUBLE)" for i in range(CODE_DIGITS)]
    names = [f"driverId__digit{i}" for i in range(CODE_DIGITS)]
    code = ", ".join(f"{digit} AS {name}" for digit, name in zip(digits, names, strict=True))
    return [
        SQLTransformer(statement="SELECT *, CAST(driverId AS STRING) AS driverId__txt FROM __THIS__"),
        StringIndexer(inputCol="driverId__txt", outputCol="driverId__idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
        CategoryMean(inputCol="driverId__idx", outputCol="driverId__mean", labelCol=label, foldCol=FOLD),
        SQLTransformer(statement=f"SELECT *, {code} FROM __THIS__"),
        VectorAssembler(inputCols=["features", "driverId__mean", *names], outputCol="driver_features", handleInvalid="keep"),
    ]


def next_position_pipeline(trees: int = 150, depth: int = 12) -> Pipeline:
    """Random forest of the next finishing position: every feature at each split."""
    forest = RandomForestRegressor(
        featuresCol="driver_features", labelCol="next_position", numTrees=trees, maxDepth=depth,
        featureSubsetStrategy="all", seed=SEED, **FOREST_EXECUTION,
    )
    return Pipeline(stages=[*feature_stages(NEXT_NUMERIC, NEXT_CATEGORICAL, scale=False), *driver_stages("next_position"), forest])


def fit_next_position(train: DataFrame, **settings: int) -> PipelineModel:
    """The fitted next-position pipeline; a race's rows are left out of the driver means they learn with."""
    folded = train.withColumn(FOLD, F.crc32(F.col("raceId").cast("string")) % 5)
    return next_position_pipeline(**settings).fit(folded)


def _next_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = read_tables(spark, root, ["race_results", "races", "circuits"])
    feats = E.next_race_features(t)
    res = once(t["race_results"], "race_results", ["raceId"]).select("resultId", "raceId")
    return materialize_for_fitting(feats.join(res, "resultId")), t["races"]


def train_next_position_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest regressor of each driver's next finishing position; held-out errors."""
    rows, races = _next_rows(spark, root)
    rows = last_races_split(rows, races, 0.2).persist()
    try:
        model = fit_next_position(rows.where(F.col("split") == "train"))
        save_pipeline(model, output_path(spark, root, "next_position_pipeline"))
        scored = model.transform(rows.where(F.col("split") == "test"))
        m = V.regression_metrics(scored, "next_position", "prediction")
        return m.select(F.col("n").alias("test_rows"), "mae", "mse", "r2")
    finally:
        rows.unpersist()


def train_next_position_regressor_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and store the next-position regressor; report held-out errors."""
    return train_next_position_regressor(spark, root)


def walk_forward_validate(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Refit the next-position pipeline on growing windows of past races and test
    on the following block; one row of sizes and MAE per fold.

    The folds are fitted at the same time, each in as few tasks as its rows need:
    every task adds statistics of every tree node to what a forest has to merge.
    """
    rows, races = _next_rows(spark, root)
    present = races.select("raceId", "date").join(rows.select("raceId").distinct(), "raceId", "left_semi")
    numbered = number_by_date(present)
    n = numbered.count()
    t = n // (folds + 1)
    data = rows.join(numbered.select("raceId", "race_number"), "raceId").persist()

    def validate(i: int) -> tuple:
        start = n - (folds - i) * t
        train = data.where(F.col("race_number") < start)
        test = data.where((F.col("race_number") >= start) & (F.col("race_number") < start + t))
        train_rows = train.count()
        model = fit_next_position(train.coalesce(max(1, math.ceil(train_rows / FOREST_TASK_ROWS))))
        err = V.regression_metrics(model.transform(test), "next_position", "prediction").first()
        return i, start, t, train_rows, err["n"], err["mae"]

    try:
        with ThreadPoolExecutor(folds) as pool:
            out = list(pool.map(inheritable_thread_target(spark)(validate), range(folds if t > 0 else 0)))
    finally:
        data.unpersist()
    return spark.createDataFrame(out, "fold int, train_races bigint, test_races bigint, train_rows bigint, test_rows bigint, mae double")


def walk_forward_validate_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold walk-forward error of the next-position model."""
    return walk_forward_validate(spark, root)
