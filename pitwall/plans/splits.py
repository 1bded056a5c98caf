"""Training-set preparation: reproducible splits, folds, resampling, weights,
samples and encoders.

Every random choice comes from a hash of the row key (``unit_hash``), so
splits and samples are the same on every run, every cluster size and every
partitioning. Exact-size cuts use bucketed global ranks rather than a
single-task window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null, unit_hash
from pitwall.operators.ordering import global_rank, hash_bucket, largest_hashes, number_by_date, quantile_bucket
from pitwall.plans import entries as E
from pitwall.sources.tables import once, read_tables
from pitwall.store import materialize

SEED = 42


def _ceil_share(share: float, n: int) -> int:
    """ceil(share * n), robust to the binary representation of share."""
    return int(math.ceil(round(share * n, 9)))


def _features(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, [*E.ENTRY_TABLES, "circuits"])
    return E.enhanced_features(E.processed_entries(t), t["circuits"])


HASH_SQL = "('0x' || substr(md5('42:' || {k}::VARCHAR), 1, 8))::UBIGINT"


# --------------------------------------------------------------------------
# Splits
# --------------------------------------------------------------------------

def split_train_test(df: DataFrame, key: str = "resultId", test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Label rows 'test' (the ceil(share n) largest hashes, ties by larger key) or 'train'."""
    test = largest_hashes(df, key, unit_hash(key, seed), lambda n: _ceil_share(test_share, n))
    return df.withColumn("split", F.when(test, "test").otherwise("train"))


def split_train_test_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact-size reproducible 80/20 split of the win-model rows."""
    return split_train_test(_features(spark, root)).select("resultId", "split")


SPLIT_CTE = f"""
WITH e AS ({E.ENHANCED_CTE}),
h AS (SELECT *, {HASH_SQL.format(k="resultId")} AS h FROM e),
r AS (SELECT *, row_number() OVER (ORDER BY h DESC, resultId DESC) AS rn, count(*) OVER () AS n FROM h)
SELECT *, CASE WHEN rn <= ceil(round(0.2 * n, 9)) THEN 'test' ELSE 'train' END AS split FROM r
"""

SPLIT_TRAIN_TEST_SQL = f"SELECT resultId, split FROM ({SPLIT_CTE})"


def stratified_split(df: DataFrame, label: str = "win", key: str = "resultId", test_share: float = 0.33, seed: int = SEED) -> DataFrame:
    """Split within each class so that classes keep their shares in both sets."""
    test = largest_hashes(df, key, unit_hash(key, seed), lambda n: _ceil_share(test_share, n), by=label)
    return df.withColumn("split", F.when(test, "test").otherwise("train"))


def stratified_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Class-preserving 67/33 split of the win-model rows."""
    return stratified_split(_features(spark, root)).select("resultId", "win", "split")


STRATIFIED_SPLIT_SQL = f"""
WITH e AS ({E.ENHANCED_CTE}),
h AS (SELECT resultId, win, {HASH_SQL.format(k="resultId")} AS h FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY win ORDER BY h DESC, resultId DESC) AS rn,
  count(*) OVER (PARTITION BY win) AS n FROM h)
SELECT resultId, win, CASE WHEN rn <= ceil(round(0.33 * n, 9)) THEN 'test' ELSE 'train' END AS split FROM r
"""


def race_numbers(results: DataFrame, races: DataFrame) -> DataFrame:
    """Races with at least one result, numbered 0..n-1 by (date, raceId).

    Races are ranked within their calendar year, so no single task numbers
    the whole calendar.
    """
    raced = races.select("raceId", "date").join(once(results, "race_results", ["raceId"]).select("raceId").distinct(), "raceId", "left_semi")
    return number_by_date(raced)


def time_series_folds(numbered: DataFrame, folds: int = 5) -> DataFrame:
    """Expanding-window folds over numbered races: fold i tests on a block of
    t = n div (folds + 1) races and trains on every earlier race."""
    n = numbered.count()
    t = n // (folds + 1)
    if t == 0:
        return numbered.sparkSession.createDataFrame([], "fold int, raceId bigint, race_number bigint, role string")
    f = numbered.select("raceId", "race_number", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    start = F.lit(n) - (F.lit(folds) - F.col("fold")) * F.lit(t)
    f = f.where(F.col("race_number") < start + F.lit(t))
    role = F.when(F.col("race_number") >= start, F.lit("test")).otherwise(F.lit("train"))
    return f.select(F.col("fold").cast("int"), "raceId", "race_number", role.alias("role"))


def time_series_folds_job(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding-window folds of races, never splitting a race."""
    t = read_tables(spark, root, ["race_results", "races"])
    return time_series_folds(race_numbers(t["race_results"], t["races"]))


TIME_SERIES_FOLDS_SQL = """
WITH r AS (SELECT raceId, date FROM races WHERE raceId IN (SELECT raceId FROM race_results)),
num AS (SELECT raceId, (row_number() OVER (ORDER BY date, raceId) - 1)::BIGINT AS race_number,
  count(*) OVER () AS n FROM r),
p AS (SELECT *, n // 6 AS t FROM num),
f AS (SELECT p.*, g.fold, n - (5 - g.fold) * t AS s FROM p, range(5) g(fold) WHERE t > 0)
SELECT fold::INTEGER AS fold, raceId, race_number, CASE WHEN race_number >= s THEN 'test' ELSE 'train' END AS role
FROM f WHERE race_number < s + t
"""


# --------------------------------------------------------------------------
# Resampling and weights
# --------------------------------------------------------------------------

def upsample_minority(train: DataFrame, label: str = "win", key: str = "resultId", seed: int = SEED) -> DataFrame:
    """Balance classes: every non-winner once plus N hashed draws of winners.

    Draw j takes the winner numbered h(j) mod m. Draws are generated and
    counted in parallel from a range of size N, so only per-winner counts
    are shuffled.
    """
    spark = train.sparkSession
    counts = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    big, m = counts.get(0, 0), counts.get(1, 0)
    losers = train.where(F.col(label) == 0).select(key, label, F.lit(1).cast("long").alias("copies"))
    if m == 0:
        return losers
    winners = train.where(F.col(label) == 1).select(key, label)
    withb, b = quantile_bucket(winners, key, 64)
    numbered = global_rank(withb, [F.col(key).asc()], F.col(b), "_n").drop(b)
    numbered = numbered.withColumn("_n", F.col("_n") - 1)
    draws = spark.range(big).select(F.pmod(unit_hash("id", seed), F.lit(m)).alias("_n"))
    drawn = draws.groupBy("_n").agg(F.count(F.lit(1)).alias("copies"))
    return losers.unionByName(numbered.join(drawn, "_n").select(key, label, "copies"))


def upsample_minority_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsampled training rows of the win model."""
    train = split_train_test(_features(spark, root)).where(F.col("split") == "train").select("resultId", "win")
    return upsample_minority(train)


UPSAMPLE_MINORITY_SQL = f"""
WITH s AS ({SPLIT_CTE}), t AS (SELECT resultId, win FROM s WHERE split = 'train'),
w AS (SELECT resultId, (row_number() OVER (ORDER BY resultId) - 1) AS i FROM t WHERE win = 1),
m AS (SELECT count(*) AS m FROM w),
d AS (SELECT ({HASH_SQL.format(k="j")} % (SELECT m FROM m)) AS i, count(*) AS c
  FROM (SELECT unnest(range((SELECT count(*) FROM t WHERE win = 0))) AS j) WHERE (SELECT m FROM m) > 0 GROUP BY 1)
SELECT resultId, win, 1::BIGINT AS copies FROM t WHERE win = 0
UNION ALL
SELECT w.resultId, 1 AS win, d.c::BIGINT AS copies FROM w JOIN d ON d.i = w.i
"""


def class_weights(train: DataFrame, label: str = "win") -> DataFrame:
    """Balanced weight per class, total / (2 n), and the positive-class weight."""
    g = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # One row per class: totals over this tiny table are cheap.
    every = Window.partitionBy()
    out = g.withColumns({
        "_tot": F.sum("n").over(every),
        "_neg": F.sum(F.when(F.col(label) == 0, F.col("n"))).over(every),
        "_pos": F.sum(F.when(F.col(label) == 1, F.col("n"))).over(every),
    })
    return out.select(
        label, "n", (F.col("_tot") / (2.0 * F.col("n"))).alias("balanced_weight"),
        F.try_divide(F.coalesce(F.col("_neg"), F.lit(0)).cast("double"), F.col("_pos").cast("double")).alias("pos_weight"),
    )


def class_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Class weights of the win-model training rows."""
    train = split_train_test(_features(spark, root)).where(F.col("split") == "train")
    return class_weights(train)


CLASS_WEIGHTS_SQL = f"""
WITH s AS ({SPLIT_CTE}), t AS (SELECT * FROM s WHERE split = 'train'),
g AS (SELECT win, count(*) AS n FROM t GROUP BY win)
SELECT win, n::BIGINT AS n, (SELECT sum(n) FROM g) / (2.0 * n) AS balanced_weight,
  coalesce((SELECT n FROM g WHERE win = 0), 0) / (SELECT n FROM g WHERE win = 1)::DOUBLE AS pos_weight
FROM g
"""


def ensure_two_classes(df: DataFrame, features, label: str = "win", key: str = "resultId") -> DataFrame:
    """Append one all-zero row of the missing class when only one class is present."""
    s = df.agg(F.min(label).alias("lo"), F.max(label).alias("hi")).first()
    if s["lo"] is None or s["lo"] != s["hi"]:
        return df
    missing = 1 - int(s["lo"])
    extra = df.limit(0).unionByName(
        df.sparkSession.createDataFrame([{}]).select(
            *[F.lit(None).cast(df.schema[key].dataType).alias(key)],
            *[F.lit(0).cast(df.schema[c].dataType).alias(c) for c in features],
            F.lit(missing).cast(df.schema[label].dataType).alias(label),
        )
    )
    return df.unionByName(extra)


def ensure_two_classes_job(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Win-model rows of one season (default the latest) with both classes guaranteed."""
    t = read_tables(spark, root, [*E.ENTRY_TABLES, "circuits"])
    rows = E.win_feature_entries(E.processed_entries(t), t["circuits"])
    if year is None:
        year = rows.agg(F.max("year")).first()[0]
    season = rows.where(F.col("year") == year).select("resultId", *E.WIN_FEATURES, "win")
    return ensure_two_classes(season, E.WIN_FEATURES)


ENSURE_TWO_CLASSES_SQL = f"""
WITH p AS ({E.PROCESSED_CTE}), e AS ({E.ENHANCED_CTE}),
s AS (SELECT e.* FROM e JOIN p ON p.resultId = e.resultId WHERE p.year = (SELECT max(year) FROM p)),
c AS (SELECT min(win) AS lo, max(win) AS hi FROM s)
SELECT * FROM s
UNION ALL
SELECT NULL::BIGINT, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 1 - lo FROM c WHERE lo = hi
"""


# --------------------------------------------------------------------------
# Samples and shuffles
# --------------------------------------------------------------------------

def hashed_sample(df: DataFrame, n: int, key: str = "resultId", seed: int = SEED) -> DataFrame:
    """The n rows with the smallest key hash (ties by key): an exact-size,
    partition-independent sample without replacement. Spark plans it as a
    per-partition top-n followed by a merge of at most n rows per task."""
    h = unit_hash(key, seed)
    return df.withColumn("_h", h).orderBy(F.col("_h").asc(), F.col(key).asc()).limit(n).drop("_h")


SAMPLE_COLUMNS = ["resultId", "raceId", "driverId", "grid", "positionOrder", "points", "laps", "statusId"]


def sample_rows_job(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """A reproducible sample of 100 race results."""
    r = once(read_tables(spark, root, ["race_results"])["race_results"], "race_results", SAMPLE_COLUMNS)
    return hashed_sample(r, n).select(*SAMPLE_COLUMNS)


SAMPLE_ROWS_SQL = f"""
SELECT {", ".join(SAMPLE_COLUMNS)} FROM (SELECT DISTINCT * FROM race_results)
ORDER BY {HASH_SQL.format(k="resultId")}, resultId LIMIT 100
"""


def shuffle_rows(df: DataFrame, key: str = "resultId", seed: int = SEED) -> DataFrame:
    """A reproducible random position for every row: rank by key hash, ties by key."""
    h = unit_hash(key, seed)
    ranked = global_rank(df.withColumn("_h", h), [F.col("_h").asc(), F.col(key).asc()], hash_bucket(F.col("_h"), 8), "shuffle_rank")
    return ranked.drop("_h")


def shuffle_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle rank of every race result."""
    r = once(read_tables(spark, root, ["race_results"])["race_results"], "race_results", [])
    return shuffle_rows(r).select("resultId", "shuffle_rank")


SHUFFLE_ROWS_SQL = f"""
SELECT resultId, row_number() OVER (ORDER BY {HASH_SQL.format(k="resultId")}, resultId)::BIGINT AS shuffle_rank
FROM (SELECT DISTINCT resultId FROM race_results)
"""


def scatter_sample_job(spark: SparkSession, root: str, cap: int = 5000) -> DataFrame:
    """Capped valid points of grid against finishing position, coloured by win."""
    r = once(read_tables(spark, root, ["race_results"])["race_results"], "race_results", ["grid", "positionOrder"])
    valid = r.where((F.col("grid") > 0) & F.col("positionOrder").isNotNull())
    from pitwall.functions.columns import win_flag

    return hashed_sample(valid, cap).select("resultId", "grid", "positionOrder", win_flag("positionOrder").alias("win"))


SCATTER_SAMPLE_SQL = f"""
SELECT resultId, grid, positionOrder, CASE WHEN positionOrder = 1 THEN 1 ELSE 0 END AS win
FROM (SELECT DISTINCT * FROM race_results) WHERE grid > 0 AND positionOrder IS NOT NULL
ORDER BY {HASH_SQL.format(k="resultId")}, resultId LIMIT 5000
"""


def pit_time_vs_gain_sample_job(spark: SparkSession, root: str, cap: int = 10000) -> DataFrame:
    """Capped points of average pit time against places gained, for plausible pit data."""
    p = E.processed_entries(read_tables(spark, root, E.ENTRY_TABLES))
    valid = p.where((F.col("avg_pit_time") > 0) & (F.col("avg_pit_time") < 60000) & (F.col("pit_stop_count") <= 4))
    return hashed_sample(valid, cap).select("resultId", "avg_pit_time", "position_gain", "pit_stop_count")


PIT_TIME_VS_GAIN_SAMPLE_SQL = f"""
SELECT resultId, avg_pit_time, position_gain, pit_stop_count FROM ({E.PROCESSED_CTE})
WHERE avg_pit_time > 0 AND avg_pit_time < 60000 AND pit_stop_count <= 4
ORDER BY {HASH_SQL.format(k="resultId")}, resultId LIMIT 10000
"""


# --------------------------------------------------------------------------
# Encoders
# --------------------------------------------------------------------------

def standardize(df: DataFrame, cols, fit_mask, prefix: str = "scaled_") -> DataFrame:
    """(x - mean) / population std, both fitted on the rows where ``fit_mask`` holds.

    A constant column divides by 1; NULL stays NULL. Only the fitted means
    and deviations reach the driver.
    """
    fit = df.where(fit_mask)
    stats = fit.agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"m_{c}") for c in cols],
                    *[F.stddev_pop(nan_to_null(F.col(c).cast("double"))).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        s = 1.0 if (s is None or s == 0) else s
        out[f"{prefix}{c}"] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s) if m is not None else F.lit(None).cast("double")
    return df.withColumns(out)


def standardize_job(spark: SparkSession, root: str) -> DataFrame:
    """Win-model features scaled with training-row means and population deviations."""
    split = split_train_test(_features(spark, root))
    out = standardize(split, E.WIN_FEATURES, F.col("split") == "train")
    return out.select("resultId", *[f"scaled_{c}" for c in E.WIN_FEATURES])


STANDARDIZE_SQL = f"""
WITH s AS ({SPLIT_CTE}),
f AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in E.WIN_FEATURES)}
  FROM s WHERE split = 'train')
SELECT resultId, {", ".join(f"({c} - m_{c}) / s_{c} AS scaled_{c}" for c in E.WIN_FEATURES)}
FROM s, f
"""

ENCODED_TEXT_COLUMNS = ["Driver", "raceName", "Team"]


def label_encode(df: DataFrame, cols, key: str = "resultId") -> DataFrame:
    """Replace text by its 0-based rank among the column's sorted distinct values.

    NULL is encoded as the text 'nan'. The distinct values of each column
    are ranked in buckets of their first two characters (a prefix keeps the
    byte order) and joined back.
    """
    filled = df.select(key, *[F.coalesce(F.col(c), F.lit("nan")).alias(c) for c in cols])
    out = filled
    for c in cols:
        distinct = filled.select(c).distinct()
        codes = global_rank(distinct, [F.col(c)], F.substring(F.col(c), 1, 2), "_r").select(
            c, (F.col("_r") - 1).cast("int").alias(f"{c}_code")
        )
        out = out.join(codes, c, "left")
    return out.select(key, *[f"{c}_code" for c in cols])


def _form(spark, root):
    return E.form_features(read_tables(spark, root, ["race_results", "races", "drivers", "constructors", "circuits", "weather"]))


def label_encode_job(spark: SparkSession, root: str) -> DataFrame:
    """Codes of driver, race and team names in the form features."""
    return label_encode(_form(spark, root), ENCODED_TEXT_COLUMNS)


LABEL_ENCODE_SQL = f"""
WITH f AS (SELECT resultId, coalesce(Driver, 'nan') AS Driver, coalesce(raceName, 'nan') AS raceName,
  coalesce(Team, 'nan') AS Team FROM ({E.FORM_FEATURES_SQL}))
SELECT resultId,
  (dense_rank() OVER (ORDER BY Driver) - 1)::INTEGER AS Driver_code,
  (dense_rank() OVER (ORDER BY raceName) - 1)::INTEGER AS raceName_code,
  (dense_rank() OVER (ORDER BY Team) - 1)::INTEGER AS Team_code
FROM f
"""


def race_order_split(df: DataFrame, races: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Mark rows of the first floor(share x races) races by (date, raceId) as training."""
    present = races.select("raceId", "date").join(df.select("raceId").distinct(), "raceId", "left_semi")
    numbered = number_by_date(present, name="_rn")
    n = present.count()
    cut = int(math.floor(round(train_share * n, 9)))
    marks = numbered.select("raceId", F.when(F.col("_rn") < cut, F.lit("train")).otherwise(F.lit("test")).alias("split"))
    return df.join(marks, "raceId", "left")


def one_hot_slots(df: DataFrame, cols, fit_mask, key: str = "resultId") -> DataFrame:
    """0-based one-hot slot of each text value among the sorted distinct training
    values (NULL when NULL or unseen) and the number of slots."""
    out = df.select(key, *cols, fit_mask.alias("_fit"))
    result = out.select(key, *cols)
    for c in cols:
        seen = out.where(F.col("_fit") & F.col(c).isNotNull()).select(c).distinct()
        slots = global_rank(seen, [F.col(c)], F.substring(F.col(c), 1, 2), "_r").select(
            c, (F.col("_r") - 1).cast("int").alias(f"{c}_slot")
        )
        width = seen.count()
        result = result.join(slots, c, "left").withColumn(f"{c}_width", F.lit(width).cast("int"))
    return result


def one_hot_encode_job(spark: SparkSession, root: str) -> DataFrame:
    """One-hot slots of team and race names fitted on the earlier 80% of races."""
    t = read_tables(spark, root, ["race_results", "races", "drivers", "constructors", "circuits", "weather"])
    form = E.form_features(t)
    res = once(t["race_results"], "race_results", ["raceId"]).select("resultId", "raceId")
    marked = materialize(race_order_split(materialize(form.join(res, "resultId")), t["races"]))
    out = one_hot_slots(marked, ["Team", "raceName"], F.col("split") == "train")
    return out.select("resultId", "Team_slot", "Team_width", "raceName_slot", "raceName_width")


ONE_HOT_ENCODE_SQL = f"""
WITH f AS ({E.FORM_FEATURES_SQL}),
fr AS (SELECT f.*, r.raceId FROM f JOIN (SELECT DISTINCT resultId, raceId FROM race_results) r ON r.resultId = f.resultId),
rn AS (SELECT raceId, row_number() OVER (ORDER BY date, raceId) AS k, count(*) OVER () AS n
  FROM races WHERE raceId IN (SELECT raceId FROM fr)),
tr AS (SELECT fr.* FROM fr JOIN rn ON rn.raceId = fr.raceId WHERE rn.k <= floor(round(0.8 * rn.n, 9))),
ts AS (SELECT Team, (row_number() OVER (ORDER BY Team) - 1)::INTEGER AS slot FROM (SELECT DISTINCT Team FROM tr WHERE Team IS NOT NULL)),
rs AS (SELECT raceName, (row_number() OVER (ORDER BY raceName) - 1)::INTEGER AS slot FROM (SELECT DISTINCT raceName FROM tr WHERE raceName IS NOT NULL))
SELECT fr.resultId, ts.slot AS Team_slot, (SELECT count(*) FROM ts)::INTEGER AS Team_width,
  rs.slot AS raceName_slot, (SELECT count(*) FROM rs)::INTEGER AS raceName_width
FROM fr LEFT JOIN ts ON ts.Team = fr.Team LEFT JOIN rs ON rs.raceName = fr.raceName
"""
