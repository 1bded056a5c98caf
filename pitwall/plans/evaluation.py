"""Evaluation of predictions: confusion counts, per-class report, exact ROC
and precision-recall areas, regression errors, residuals and model choice.

Every metric takes a table of labels and predictions or scores, so the same
code evaluates a model on held-out rows or any other scored table. Curves
are built from per-score counts and running totals over buckets of the
score, never from a single-task window over all rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ordering import running_totals


def confusion_matrix(df: DataFrame, label: str = "actual", pred: str = "predicted", classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Count of rows per (actual, predicted) class pair, zeros included."""
    spark = df.sparkSession
    axis = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = df.groupBy(F.col(label).cast("int").alias("actual"), F.col(pred).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return axis.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def classification_report(df: DataFrame, label: str = "actual", pred: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class of a binary label, with macro and
    weighted averages and accuracy. An undefined ratio is 0."""
    a, p = F.col(label), F.col(pred)
    c = df.agg(
        F.count(F.when((a == 1) & (p == 1), 1)).alias("tp1"),
        F.count(F.when((a == 0) & (p == 0), 1)).alias("tp0"),
        F.count(F.when(p == 1, 1)).alias("pp1"),
        F.count(F.when(p == 0, 1)).alias("pp0"),
        F.count(F.when(a == 1, 1)).alias("s1"),
        F.count(F.when(a == 0, 1)).alias("s0"),
        F.count(F.lit(1)).alias("n"),
    )

    def ratio(x, y):
        return F.coalesce(F.try_divide(F.col(x).cast("double"), F.col(y).cast("double")), F.lit(0.0))

    c = c.withColumns({"p0": ratio("tp0", "pp0"), "r0": ratio("tp0", "s0"), "p1": ratio("tp1", "pp1"), "r1": ratio("tp1", "s1")})
    f = {k: F.coalesce(F.try_divide(2 * F.col(f"p{k}") * F.col(f"r{k}"), F.col(f"p{k}") + F.col(f"r{k}")), F.lit(0.0)) for k in "01"}
    c = c.withColumns({"f0": f["0"], "f1": f["1"]})
    w = {k: F.coalesce(F.try_divide(F.col(f"s{k}").cast("double"), F.col("n").cast("double")), F.lit(0.0)) for k in "01"}
    acc = F.coalesce(F.try_divide((F.col("tp0") + F.col("tp1")).cast("double"), F.col("n").cast("double")), F.lit(0.0))

    def row(lbl, prec, rec, f1, sup):
        return F.struct(F.lit(lbl).alias("label"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1"), sup.cast("long").alias("support"))

    rows = [
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", F.col("p0") * w["0"] + F.col("p1") * w["1"], F.col("r0") * w["0"] + F.col("r1") * w["1"],
            F.col("f0") * w["0"] + F.col("f1") * w["1"], F.col("n")),
        row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, F.col("n")),
    ]
    return c.select(F.inline(F.array(*rows)))


def _score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) != 1, 1)).alias("neg"),
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs
    ranked correctly by score, ties counting one half. NULL with one class."""
    counts = _score_counts(df, label, score)
    cum = running_totals(counts, "score", ["neg"])  # negatives with score <= s
    per_score = cum.select((F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg"))).alias("_c"), "pos", "neg")
    t = per_score.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("_c").alias("_c"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return t.select(
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        F.when(both, F.col("_c") / (F.col("positives") * F.col("negatives")).cast("double")).alias("auc"),
    )


def pr_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall at every distinct score threshold, and the trapezoid
    area under precision over recall starting at (recall 0, precision 1).

    Points are visited in descending score order; a point's predecessor is
    the same counts without its own score's rows, so each area slice is
    computed on its row and the slices are summed.
    """
    counts = _score_counts(df, label, score)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = totals["P"] or 0, totals["N"] or 0
    spark = df.sparkSession
    schema = "threshold double, tp bigint, fp bigint, precision double, recall double, pr_auc double"
    if P == 0 or N == 0:
        return spark.createDataFrame([], schema)
    cum = running_totals(counts, "score", ["pos", "neg"], descending=True)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 == 0, F.lit(1.0)).otherwise(tp0 / (tp0 + fp0))
    rec, rec0 = tp / F.lit(float(P)), tp0 / F.lit(float(P))
    curve = cum.select(
        F.col("score").alias("threshold"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
        prec.alias("precision"), rec.alias("recall"), ((rec - rec0) * (prec + prec0) / 2.0).alias("_slice"),
    )
    area = curve.agg(F.sum("_slice")).first()[0]
    return curve.select("threshold", "tp", "fp", "precision", "recall", F.lit(area).cast("double").alias("pr_auc"))


def regression_metrics(df: DataFrame, label: str = "actual", pred: str = "predicted") -> DataFrame:
    """n, mean absolute error, mean squared error and R squared (NULL when the
    actual values are constant)."""
    err = F.col(pred).cast("double") - F.col(label).cast("double")
    t = df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"), (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("_sst"),
    )
    return t.select("n", "mae", "mse", F.when(F.col("_sst") > 0, 1.0 - F.col("_sse") / F.col("_sst")).alias("r2"))


def residuals(df: DataFrame, key: str = "resultId", label: str = "actual", pred: str = "predicted") -> DataFrame:
    """Predicted against actual per row, with the residual predicted - actual."""
    return df.select(key, F.col(label).alias("actual"), F.col(pred).alias("predicted"), (F.col(pred) - F.col(label)).alias("residual"))


# Models compared for the win classifier, in tie-break order.
MODEL_PRIORITY = ("logistic", "forest", "boosted")


def compare_models(scored: Mapping[str, DataFrame | None], label: str = "label", score: str = "score",
                   priority: Sequence[str] = MODEL_PRIORITY) -> DataFrame:
    """ROC AUC per model and the single best one (ties to the earliest in ``priority``).

    A model without scored rows gets 0.
    """
    spark = next(d for d in scored.values() if d is not None).sparkSession
    parts = []
    for i, name in enumerate(priority):
        df = scored.get(name)
        if df is None:
            parts.append(spark.createDataFrame([(name, 0.0, i)], "model string, roc_auc double, _prio int"))
            continue
        auc = roc_auc(df, label, score).select(
            F.lit(name).alias("model"),
            F.when(F.col("positives") + F.col("negatives") == 0, F.lit(0.0)).otherwise(F.col("auc")).alias("roc_auc"),
            F.lit(i).alias("_prio"),
        )
        parts.append(auc)
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    # One row per model: ranking the few rows is cheap.
    best = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("_prio"))
    return allm.select("model", "roc_auc", (F.row_number().over(best) == 1).alias("is_best"))
