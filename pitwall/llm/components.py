"""Connected components of a graph in a DataFrame, by alternating star contractions.

Each round points every node's larger neighbours, then its smaller ones, to the
smallest node next to it. The number of rounds grows with the logarithm of the
longest path. Rounds are kept in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges ``a > b``, some perhaps repeated, each pointing closer to the smallest node of its component."""
    near = edges.select(F.col("a").alias("node"), F.col("b").alias("next"))
    if larger:
        near = near.union(edges.select("b", "a"))
    least = near.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("least"))
    moved = near.join(least, "node")
    if larger:
        moved = moved.where(F.col("next") > F.col("node")).select(F.col("next").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("next").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.where("a > b")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b`` but the smallest of each component.

    ``component`` is the smallest node that can be reached.
    """
    state = lambda frame: tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = state(edges)
    while before[0]:
        edges = _contract(_contract(edges, True), False).distinct().checkpoint()
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
