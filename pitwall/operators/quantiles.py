"""Exact quantiles of columns with any number of different values.

Spark's exact percentile keeps a count of every different value in one task.
That is fine for places and laps, but not for measured values of billions of
rows. There, approximate quantiles first enclose the wanted ranks between two
values, and only what lies between them is counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null
from pitwall.store import materialize

#: Different values of a column whose counts fit one task.
COUNTED_VALUES = 1_000_000
#: Ranks of approximate quantiles are right to 1 / ACCURACY of the rows.
ACCURACY = 10_000


class _Search:
    """One quantile of a column: its two ranks lie among the ``rows`` values from ``low`` to ``high``."""

    def __init__(self, column: str, share: float, rows: int) -> None:
        position = share * (rows - 1)
        self.column, self.weight = column, position - math.floor(position)
        self.first, self.last = math.floor(position) + 1, math.ceil(position) + 1
        self.low, self.high, self.below, self.rows = -math.inf, math.inf, 0, rows
        self.margin = 2 / ACCURACY

    def inside(self, low: float, high: float) -> Column:
        return F.when(F.col(self.column).between(F.lit(low), F.lit(high)), F.col(self.column))

    def ends(self) -> Column:
        """Values shortly before and after the wanted ranks."""
        shares = (self.first - self.below - 1) / self.rows - self.margin, (self.last - self.below) / self.rows + self.margin
        return F.percentile_approx(self.inside(self.low, self.high), [min(max(s, 0.0), 1.0) for s in shares], ACCURACY)

    def counts(self, low: float, high: float) -> Column:
        """How many values lie below ``low``, from there to ``high``, and how many of these differ."""
        values = self.inside(low, high)
        return F.struct(F.count_if(F.col(self.column) < low).alias("below"), F.count(values).alias("rows"), F.approx_count_distinct(values).alias("different"))

    def value(self, rank: int) -> Column:
        """The value at a rank, from the counts of those within the bounds."""
        within = f"CASE WHEN `{self.column}` BETWEEN double('{self.low}') AND double('{self.high}') THEN `{self.column}` END"
        return F.expr(f"percentile_disc({(rank - self.below - 0.5) / self.rows!r}D) WITHIN GROUP (ORDER BY {within})")


def _narrow(values: DataFrame, searches: list[_Search]) -> None:
    """Move the bounds of every search together until few different values are left between them."""
    while searches:
        ends = values.agg(*[s.ends().alias(str(i)) for i, s in enumerate(searches)]).first()
        found = values.agg(*[s.counts(*ends[i]).alias(str(i)) for i, s in enumerate(searches)]).first()
        left = []
        for search, (low, high), (below, rows, different) in zip(searches, ends, found, strict=True):
            if not below < search.first <= search.last <= below + rows:
                search.margin *= 4  # the approximation missed a rank
                left.append(search)
                continue
            # Few rows cannot be told apart any further by approximate ranks.
            if different > COUNTED_VALUES and rows < search.rows / 2:
                left.append(search)
            search.low, search.high, search.below, search.rows = low, high, below, rows
        searches = left


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> dict[str, list[float | None]]:
    """Interpolated quantiles of numeric columns, as Spark's ``percentile`` gives them.

    NULL and NaN do not count; a column without values has None. Only the
    quantiles and the bounds around them reach the driver process.
    """
    names = [f"c{i}" for i in range(len(columns))]
    # Several passes follow, which must not repeat the joins and windows behind the columns.
    values = materialize(df.select(*[nan_to_null(F.col(c).cast("double")).alias(n) for c, n in zip(columns, names, strict=True)]))
    sizes = values.agg(*[F.struct(F.count(n), F.approx_count_distinct(n)).alias(n) for n in names]).first()
    found: dict[str, list[float | None]] = {}
    few = [n for n in names if sizes[n][1] <= COUNTED_VALUES]
    if few:
        found |= values.agg(*[F.percentile(n, list(shares)).alias(n) for n in few]).first().asDict()
    many = [n for n in names if n not in found]
    if many:
        searches = [_Search(n, share, sizes[n][0]) for n in many for share in shares]
        _narrow(values, searches)
        ends = values.agg(*[s.value(rank).alias(f"{i}_{rank}") for i, s in enumerate(searches) for rank in {s.first, s.last}]).first()
        for i, s in enumerate(searches):
            low, high = ends[f"{i}_{s.first}"], ends[f"{i}_{s.last}"]
            found.setdefault(s.column, []).append(low if low == high else (1 - s.weight) * low + s.weight * high)
    return {c: found[n] or [None] * len(shares) for c, n in zip(columns, names, strict=True)}


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """The exact median of each column: the mean of the middle two values of an even number."""
    return {c: values[0] for c, values in exact_quantiles(df, columns, [0.5]).items()}
