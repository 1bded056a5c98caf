"""Comparing two sources of the same records, row by row and field by field."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EQUAL, DIFFERENT, ONLY_LEFT, ONLY_RIGHT = "equal", "different", "only_left", "only_right"


def match_rows(left: DataFrame, right: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Pair the rows of two tables with equal keys and compare their fields.

    Both tables have the key and field columns, in comparable types. Rows are
    paired one to one: where a key repeats, its rows pair up in the order of
    their fields, so the sides always add up. A row with a NULL key pairs with
    nothing, and a missing field equals only a missing field.

    Returns the keys, ``state`` (equal, different, only_left or only_right) and
    ``differences``: field, left and right value (as text) of each field that differs.
    """
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy(*fields)).alias("_turn")
    sides = [df.select(*keys, turn, F.struct(*fields).alias(name)) for df, name in ((left, "_left"), (right, "_right"))]
    pairs = sides[0].join(sides[1], [*keys, "_turn"], "full")
    unequal = [
        F.when(
            ~F.col(f"_left.{f}").eqNullSafe(F.col(f"_right.{f}")),
            F.struct(F.lit(f).alias("field"), F.col(f"_left.{f}").cast("string").alias("left"), F.col(f"_right.{f}").cast("string").alias("right")),
        )
        for f in fields
    ]
    both = F.col("_left").isNotNull() & F.col("_right").isNotNull()
    differences = F.when(both, F.filter(F.array(*unequal), lambda d: d.isNotNull()))
    state = (
        F.when(F.col("_right").isNull(), ONLY_LEFT).when(F.col("_left").isNull(), ONLY_RIGHT)
        .when(F.size("differences") == 0, EQUAL).otherwise(DIFFERENT)
    )
    return pairs.withColumn("differences", differences).select(*keys, state.alias("state"), "differences")
