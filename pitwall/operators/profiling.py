"""Whole-table and grouped profiles: counts, summaries, correlations, box plots,
histograms and kernel densities.

Each profile is one or two aggregations whose partial results combine
map-side, so the shuffle carries one small row per group and task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null
from pitwall.operators.quantiles import exact_quantiles


#: Columns of a text summary after the column's name, and their types.
TEXT_SUMMARY = {"count": "bigint", "distinct_values": "bigint", "top": "string", "freq": "bigint"}


def _stack(labels_and_exprs: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> Column:
    """An inline array of structs, one per label, for exploding a wide row into rows."""
    structs = []
    for label, exprs in labels_and_exprs:
        fields = [F.lit(label).alias(names[0])]
        fields += [e.alias(n) for e, n in zip(exprs, names[1:])]
        structs.append(F.struct(*fields))
    return F.inline(F.array(*structs))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: SQL type name, non-NULL and NULL counts over all stored rows."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    rows = [
        (f.name, [F.lit(f.dataType.simpleString()), F.col(f"_nn{i}"), F.col("_rows") - F.col(f"_nn{i}")])
        for i, f in enumerate(fields)
    ]
    return wide.select(_stack(rows, ["column_name", "data_type", "non_null", "nulls"]))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(cols):
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = [
        (c, [*[F.col(f"{p}{i}") for p in ("n", "m", "s", "lo")], *[F.lit(q).cast("double") for q in quartiles[c]], F.col(f"hi{i}")])
        for i, c in enumerate(cols)
    ]
    return wide.select(_stack(rows, ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]))


def describe_text(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Non-NULL values, different values, and the most frequent one of text columns (default: all).

    Values are counted per column first, so a column with as many values as rows
    is spread over all tasks. Text compares exactly; ties go to the smallest by code point.
    """
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"] if cols is None else list(cols)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    if not cols:
        return names.select("column_name", *[F.lit(None).cast(t).alias(n) for n, t in TEXT_SUMMARY.items()])
    values = df.select(_stack([(c, [F.col(f"`{c}`")]) for c in cols], ["column_name", "value"])).where(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct_values"), F.min(F.struct((-F.col("n")).alias("less"), "value")).alias("first")
    )
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.col("first.value").alias("top"), (-F.col("first.less")).alias("freq"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns over pairwise-complete rows.

    r is NULL when fewer than two rows are complete or a column is constant on
    them. Each row is spread into one (pair, x, y) record per unordered pair,
    and the records are aggregated per pair with map-side partial sums, so
    the work is one small aggregate rather than one very wide one. Each pair
    is computed once and mirrored, so r(a, b) equals r(b, a) exactly.
    """
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    xs = [nan_to_null(F.col(c).cast("double")) for c in cols]
    spread = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), xs[i].alias("x"), xs[j].alias("y")) for i, j in pairs
    ]))).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = spread.groupBy("i", "j").agg(
        F.count(F.lit(1)).alias("pairs"), F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
    )
    names = df.sparkSession.createDataFrame(
        [(i, j, cols[i], cols[j]) for i, j in pairs] + [(i, j, cols[j], cols[i]) for i, j in pairs if i != j],
        "i int, j int, col_a string, col_b string",
    )
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when(denom > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / denom)))
    # The pair-name table has one row per ordered column pair.
    out = names.join(F.broadcast(stats.select("i", "j", "pairs", r.alias("r"))), ["i", "j"], "left")
    return out.select("col_a", "col_b", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "r")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-NULL value, ranked by count then value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    # One row per distinct value: a small table, so the ranking window is cheap.
    everything = Window.partitionBy()
    ranked = counts.withColumns({
        "share": F.col("count") / F.sum("count").over(everything),
        "rank": F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("value").asc())),
    })
    return ranked.select("rank", "value", "count", "share")


def box_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Quartiles, whiskers (at the furthest values within 1.5 IQR) and outliers per group."""
    x = F.col(col).cast("double")
    q = df.groupBy(by).agg(
        F.count(x).alias("n"), F.percentile(x, 0.25).alias("q1"),
        F.percentile(x, 0.5).alias("median"), F.percentile(x, 0.75).alias("q3"),
    ).withColumns({
        "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
    })
    joined = df.select(by, x.alias("_x")).join(q.select(by, "_lo", "_hi"), [by], "left")
    extra = joined.groupBy(by).agg(
        F.min(F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))).alias("_wl"),
        F.max(F.when(F.col("_x") <= F.col("_hi"), F.col("_x"))).alias("_wh"),
        F.count(F.when((F.col("_x") < F.col("_lo")) | (F.col("_x") > F.col("_hi")), F.lit(1))).alias("outliers"),
    )
    out = q.join(extra, [by], "left")
    return out.select(
        by, "n", "q1", "median", "q3",
        F.least(F.col("_wl"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_wh"), F.col("q3")).alias("upper_whisker"),
        F.col("outliers").cast("long").alias("outliers"),
    )


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from the smallest to the largest value; the last bin is closed.

    Empty bins are included with count 0. When all values are equal, bin 1
    holds them all.
    """
    spark = df.sparkSession
    x = nan_to_null(F.col(col).cast("double"))
    vals = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    stats = vals.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    axis = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return axis.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count"))
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("_x") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return axis.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from the smallest to the largest value.

    Bandwidth is the sample std times n^(-1/5). Values are first counted per
    distinct value; each distinct value then adds its weighted kernel to every
    grid point, and the grid points are summed in a grouped aggregation.
    """
    spark: SparkSession = df.sparkSession
    x = nan_to_null(F.col(col).cast("double"))
    vals = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    s = vals.agg(F.count("_x").alias("n"), F.stddev_samp("_x").alias("sd"), F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    n, sd, lo, hi = s["n"], s["sd"], s["lo"], s["hi"]
    step = ((hi - lo) / (points - 1)) if lo is not None else None
    grid = spark.range(points).select(F.col("id").cast("int").alias("k"))
    grid = grid.withColumn("x", (F.lit(lo) + F.col("k") * F.lit(step)).cast("double") if lo is not None else F.lit(None).cast("double"))
    h = (sd * n ** (-0.2)) if (sd is not None and n >= 2) else None
    if h is None or h == 0:
        return grid.withColumn("density", F.lit(None).cast("double"))
    counts = vals.groupBy("_x").agg(F.count(F.lit(1)).alias("_w"))
    contrib = counts.select("_x", "_w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    p = F.lit(lo) + F.col("k") * F.lit(step)
    u = (p - F.col("_x")) / F.lit(h)
    contrib = contrib.select("k", (F.col("_w") * F.exp(-(u * u) / 2.0)).alias("_c"))
    scale = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    sums = contrib.groupBy("k").agg((F.sum("_c") * F.lit(scale)).alias("density"))
    return grid.join(sums, "k", "left").select("k", "x", F.coalesce("density", F.lit(0.0)).alias("density"))


def group_mean_ci(df: DataFrame, by: str, col: str, z: float = 1.96) -> DataFrame:
    """Mean per group with a normal interval mean -/+ z * sample std / sqrt(n)."""
    x = F.col(col).cast("double")
    g = df.groupBy(by).agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("_sd"))
    half = F.lit(z) * F.col("_sd") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return g.select(by, "n", "mean", F.when(ok, F.col("mean") - half).alias("lower"), F.when(ok, F.col("mean") + half).alias("upper"))
