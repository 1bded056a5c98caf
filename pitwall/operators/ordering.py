"""Exact global ranks and running totals without a single-partition window.

A window with no partition key runs in one task. Instead, rows are cut into
ordered buckets (a monotone coarsening of the sort order), each bucket is
counted, the small table of bucket totals is turned into offsets, and rows
are ranked within their bucket plus its offset. Every step is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_bucket(h: Column, buckets_log2: int = 8, descending: bool = False) -> Column:
    """Bucket of a 32-bit hash value: its top bits (flipped for descending order)."""
    b = F.shiftright(h, 32 - buckets_log2)
    return (F.lit((1 << buckets_log2) - 1) - b) if descending else b


def quantile_bucket(df: DataFrame, col: str, buckets: int = 64, descending: bool = False) -> tuple[DataFrame, str]:
    """Add an ordered bucket column from approximate quantiles of ``col``.

    Only the bucket boundaries (at most ``buckets`` numbers) reach the driver.
    Returns the DataFrame and the bucket column name.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(col, probs, 0.001) if buckets > 1 else []
    splits = sorted(set(c for c in cuts if c is not None))
    splits = [float("-inf"), *splits, float("inf")]
    bz = Bucketizer(splits=splits, inputCol=col, outputCol="_qb", handleInvalid="keep")
    out = bz.transform(df)
    if descending:
        out = out.withColumn("_qb", F.lit(float(len(splits))) - F.col("_qb"))
    return out, "_qb"


def _offsets(df: DataFrame, bucket: str, by: Sequence[str] = ()) -> DataFrame:
    """Exclusive prefix totals of bucket sizes within each group; the table is small."""
    sizes = df.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*by, bucket, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    name: str = "rank",
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact 1-based row number of every row in a total order (within ``by`` groups).

    ``bucket`` must be monotone in ``order``: a row in a smaller bucket always
    sorts first. The window then runs per (group, bucket), so a group as
    large as the whole table is still spread over many tasks. The table of
    bucket totals is bounded by groups x buckets and is broadcast.
    """
    withb = df.withColumn("_bucket", bucket)
    offs = _offsets(withb, "_bucket", by)
    w = Window.partitionBy(*by, "_bucket").orderBy(*order)
    return (
        withb.join(F.broadcast(offs), [*by, "_bucket"])
        .withColumn(name, (F.row_number().over(w) + F.col("_offset")).cast("long"))
        .drop("_bucket", "_offset")
    )


def largest_hashes(df: DataFrame, key: str, hashed: Column, share: Callable[[int], int], by: str | None = None) -> Column:
    """A condition that holds for exactly ``share(n)`` of the n rows (of each ``by`` group, of which
    there are few): those with the largest hashes, ties by larger key.

    Rows are counted by the leading 16 of the hash's 32 bits, and only those that
    share the cut's leading bits are put in order. Nothing else is shuffled.
    """
    rows = df.select(hashed.alias("_h"), F.col(key).alias("_key"), (F.lit(0) if by is None else F.col(by)).alias("_by"))
    top = F.shiftright("_h", 16)
    counts: dict = {}
    for r in rows.groupBy("_by", top.alias("top")).count().collect():
        counts.setdefault(r["_by"], {})[r["top"]] = r["count"]
    chosen, cuts = F.lit(False), []
    for group, sizes in counts.items():
        left = share(sum(sizes.values()))
        for bits in sorted(sizes, reverse=True):
            if left <= sizes[bits]:
                cuts.append((group, bits, left))
                break
            left -= sizes[bits]
    near = [F.col("_by").eqNullSafe(F.lit(group)) & (top == bits) for group, bits, left in cuts if left]
    if not near:
        return chosen
    place = F.row_number().over(Window.partitionBy("_by").orderBy(F.col("_h").desc(), F.col("_key").desc()))
    ranked = rows.where(reduce(Column.__or__, near)).withColumn("_place", place)
    wanted = reduce(Column.__or__, [F.col("_by").eqNullSafe(F.lit(group)) & (F.col("_place") == left) for group, _, left in cuts])
    for last in ranked.where(wanted).collect():
        reached = (hashed > last["_h"]) | ((hashed == last["_h"]) & (F.col(key) >= F.lit(last["_key"])))
        chosen = chosen | (reached if by is None else F.col(by).eqNullSafe(F.lit(last["_by"])) & reached)
    return chosen


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = False,
    buckets: int = 64,
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in the order of a unique key.

    ``df`` must hold one row per distinct ``order_col`` value (aggregate
    first). Buckets come from approximate quantiles of the key, so each window
    task handles about 1 / ``buckets`` of the rows.
    """
    withb, b = quantile_bucket(df, order_col, buckets, descending)
    sizes = withb.groupBy(b).agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.select(b, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in value_cols])
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy(b).orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = withb.join(F.broadcast(offs), b)
    out = out.withColumns({f"{prefix}{c}": F.sum(c).over(w) + F.col(f"_o_{c}") for c in value_cols})
    return out.drop(b, *[f"_o_{c}" for c in value_cols])


def number_by_date(df: DataFrame, date_col: str = "date", key: str = "raceId", name: str = "race_number") -> DataFrame:
    """0-based number of every row in (date, key) order, ranked per calendar year
    and offset by the sizes of earlier years."""
    out = global_rank(df, [F.col(date_col), F.col(key)], F.year(F.col(date_col)), name)
    return out.withColumn(name, F.col(name) - 1)
