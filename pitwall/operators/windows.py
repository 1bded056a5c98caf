"""Per-entity time-series features over ordered rows (windows).

Orders must be total: callers end them with a unique key such as resultId,
so results never depend on how rows happen to arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def rolling_mean(keys, order, col, n: int) -> Column:
    """Mean over the current row and up to n - 1 earlier rows."""
    return F.avg(F.col(col)).over(_w(keys, order).rowsBetween(1 - n, 0))


def prior_rolling_mean(keys, order, col, n: int = 3) -> Column:
    """Mean over up to n earlier rows, the current row excluded; NULL on the first."""
    return F.avg(F.col(col)).over(_w(keys, order).rowsBetween(-n, -1))


def rolling_std(keys, order, col, n: int = 5) -> Column:
    """Sample standard deviation over the current and up to n - 1 earlier rows."""
    return F.stddev_samp(F.col(col).cast("double")).over(_w(keys, order).rowsBetween(1 - n, 0))


def prior_mean(keys, order, col) -> Column:
    """Mean over all earlier rows of the group; NULL on the first."""
    return F.avg(F.col(col)).over(_w(keys, order).rowsBetween(Window.unboundedPreceding, -1))


def mean_so_far(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], col: str, out: str, current: bool = False) -> DataFrame:
    """Add the mean over all earlier rows of the key (and the current one), for keys of any size.

    ``chunk`` names a column monotone in ``order``, such as the season. Rows are
    summed within their (key, chunk), and the totals of earlier chunks are
    carried forward, so one key's rows are spread over many tasks. NULL where
    there are no earlier values.
    """
    part = [*keys, chunk]
    so_far = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*part).agg(F.sum(col).alias("_sum"), F.count(col).alias("_count"))
    carried = totals.select(*part, F.sum("_sum").over(before).alias("_sum"), F.sum("_count").over(before).alias("_count"))

    def total(own: Column, earlier: str) -> Column:
        return F.coalesce(own, F.lit(0)) + F.coalesce(F.col(earlier), F.lit(0))

    rows = df.withColumns({"_own_sum": F.sum(col).over(so_far), "_own_count": F.count(col).over(so_far)}).join(carried, part, "left")
    mean = F.try_divide(total(F.col("_own_sum"), "_sum"), total(F.col("_own_count"), "_count"))
    return rows.select(*df.columns, mean.alias(out))


def partition_mean(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Add the mean over each whole group, from totals that are combined before the shuffle."""
    return df.join(df.groupBy(*keys).agg(F.avg(col).alias(out)), list(keys), "left").select(*df.columns, out)


def all_but_last_mean(keys, order, col) -> Column:
    """Mean of the group's values without its last row, the same on every row of
    the group; NULL for a one-row group. (Each value is shifted one row down in
    order, which drops the last, and the shifted values are averaged.)"""
    shifted = F.lag(F.col(col)).over(_w(keys, order))
    return F.avg(shifted).over(Window.partitionBy(*keys))


def next_value(keys, order, col) -> Column:
    """The value of the next row of the group (NULL on the last)."""
    return F.lead(F.col(col)).over(_w(keys, order))


def previous_value(keys, order, col) -> Column:
    """The value of the previous row of the group (NULL on the first)."""
    return F.lag(F.col(col)).over(_w(keys, order))


def frame_median(col: Column, window) -> Column:
    """Exact median (mean of the two middle values for an even count) of the
    non-NULL values in a bounded row frame; NULL when the frame has none.

    The frame's values are collected (a frame of a few rows) and sorted.
    """
    vals = F.array_sort(F.collect_list(col).over(window))
    n = F.size(vals)
    lo = F.element_at(vals, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(vals, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2.0)


def last_n(df: DataFrame, keys, order_desc: Sequence[Column], n: int = 5, rank_col: str = "_recent") -> DataFrame:
    """The last n rows of each group, given the order from latest to earliest.

    Spark plans this as a per-group limit, so each task keeps at most n rows
    per group while sorting.
    """
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_desc))
    return df.withColumn(rank_col, rn).where(F.col(rank_col) <= n)


def group_max_ratio(df: DataFrame, keys, col: str, out: str) -> DataFrame:
    """col / max(col) per group, via a grouped aggregate joined back on the keys."""
    mx = df.groupBy(*keys).agg(F.max(col).alias("_max"))
    return df.join(mx, list(keys), "left").withColumn(out, F.try_divide(F.col(col).cast("double"), F.col("_max").cast("double"))).drop("_max")


def split_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    outputs: dict,
    before: int = 0,
    after: int = 0,
    distinct_on: Sequence[str] | None = None,
    shuffle: bool = True,
) -> DataFrame:
    """Row-frame window functions per key, computed per (key, chunk).

    ``chunk`` names a column monotone in ``order`` (for example the season
    of the race date), so one key's rows are spread over many tasks instead
    of one. With ``shuffle=False`` the caller has already hash-partitioned
    ``df`` by (keys, chunk) and that partitioning is reused.
    ``outputs`` maps a column name to (function of the per-(key, chunk)
    window spec returning the windowed column, direction), where direction
    is "back" for frames reaching at most ``before`` rows back (and none
    ahead) and "ahead" for frames reaching at most ``after`` rows ahead (and
    none back). ``distinct_on`` drops repeated deliveries (rows equal on
    those columns are copies) on the same shuffle.

    The table is shuffled once, by (key, chunk), windowed per chunk and
    checkpointed to the shared checkpoint folder. Rows far enough inside
    their chunk already see their whole frame and are kept as they are.
    Only the first ``before`` and last ``after`` rows of each chunk are
    computed again, on a small table that adds the ``before`` rows preceding
    the chunk and the ``after`` rows following it; the result is the union
    of both parts, so nothing large is joined or shuffled again.
    """
    from pitwall.store import materialize

    keys, order = list(keys), list(order)
    part = [*keys, chunk]
    base = df.repartition(*part) if shuffle else df
    if distinct_on:
        base = base.dropDuplicates([*part, *distinct_on])
    w = Window.partitionBy(*part).orderBy(*order)
    names = list(outputs)
    if before == 0 and after == 0:
        return base.withColumns({n: fn(w) for n, (fn, _) in outputs.items()})
    pos = F.row_number().over(w)
    rpos = F.row_number().over(Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order]))
    local = base.withColumns({"_pos": pos, "_rpos": rpos})
    local = materialize(local.withColumns({n: fn(w) for n, (fn, _) in outputs.items()}))
    cols = [c for c in df.columns]
    edge_cond = (F.col("_pos") <= before) | (F.col("_rpos") <= after)
    edge = local.where(edge_cond)
    chunks = edge.select(*keys, F.col(chunk).alias("_target")).distinct()
    small = edge.withColumn("_halo", F.lit(False))
    for n, rank, earlier, pick in (
        (before, "_rpos", True, [F.col(c).desc() for c in order]),
        (after, "_pos", False, [F.col(c).asc() for c in order]),
    ):
        if n == 0:
            continue
        near = local.where(F.col(rank) <= n).select(*cols)
        cand = near.join(chunks, keys)
        cand = cand.where(F.col(chunk) < F.col("_target") if earlier else F.col(chunk) > F.col("_target"))
        cand = last_n(cand, [*keys, "_target"], pick, n, "_near")
        halo = cand.select(*[c for c in cols if c != chunk], F.col("_target").alias(chunk))
        halo = halo.withColumns({"_pos": F.lit(None).cast("int"), "_rpos": F.lit(None).cast("int"), "_halo": F.lit(True)})
        halo = halo.withColumns({nm: F.lit(None).cast(local.schema[nm].dataType) for nm in names})
        small = small.unionByName(halo)
    redo = small.withColumns({f"_fix_{nm}": fn(w) for nm, (fn, _) in outputs.items()}).where(~F.col("_halo"))
    needs = {"back": F.col("_pos") <= before, "ahead": F.col("_rpos") <= after}
    redo = redo.withColumns({
        nm: F.when(needs[way], F.col(f"_fix_{nm}")).otherwise(F.col(nm)) for nm, (_, way) in outputs.items()
    })
    keep = [*cols, *names]
    return local.where(~edge_cond).select(*keep).unionByName(redo.select(*keep))
