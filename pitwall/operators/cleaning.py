"""Projection, cleaning, type coercion and imputation operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import nan_to_null, parse_double
from pitwall.operators.quantiles import exact_medians


def dedupe(df: DataFrame) -> DataFrame:
    """Count exact repeated rows once (NaN equals NaN, NULL equals NULL)."""
    return df.dropDuplicates()


def project(df: DataFrame, keep=None, drop=None, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep, drop and rename columns; absent names are skipped for drop and rename."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*[c for c in drop if c in out.columns])
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})
    return out


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def select_matching(df: DataFrame, types=None, name_contains: str | None = None) -> DataFrame:
    """Columns of the given Spark types, or whose name contains a text (case-insensitive)."""
    cols = []
    for f in df.schema.fields:
        if types is not None and not isinstance(f.dataType, tuple(types)):
            continue
        if name_contains is not None and name_contains.lower() not in f.name.lower():
            continue
        cols.append(f.name)
    return df.select(*cols)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of a DataFrame."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def drop_nulls(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows where any listed column (default: any column) is NULL."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; names all of them."""


def conform_schema(
    df: DataFrame,
    aliases: Mapping[str, Iterable[str]] | None = None,
    defaults: Mapping[str, object] | None = None,
    required: Iterable[str] = (),
) -> DataFrame:
    """Rename synonyms to standard names, add absent columns, and check required ones.

    ``aliases`` maps a standard name to its synonyms; when several are present
    the first non-NULL value wins. ``defaults`` gives a typed literal for each
    column that is still absent. Missing required columns are all reported.
    """
    present = {c.lower(): c for c in df.columns}
    exprs: dict[str, Column] = {}
    consumed: set[str] = set()
    for std, syns in (aliases or {}).items():
        found = [present[s.lower()] for s in [std, *syns] if s.lower() in present]
        if found:
            exprs[std] = F.coalesce(*[F.col(f"`{c}`") for c in found]) if len(found) > 1 else F.col(f"`{found[0]}`")
            consumed.update(found)
    for name, value in (defaults or {}).items():
        if name not in exprs and name.lower() not in present:
            exprs[name] = F.lit(value)
    missing = [r for r in required if r not in exprs and r.lower() not in present]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))
    keep = [F.col(f"`{c}`") for c in df.columns if c not in consumed and c.lower() not in {k.lower() for k in exprs}]
    return df.select(*keep, *[e.alias(n) for n, e in exprs.items()])


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; text that is not a number becomes NULL for numeric targets."""
    out = {}
    for name, typ in types.items():
        c = F.col(name)
        if typ in ("double", "float"):
            src = df.schema[name].dataType
            out[name] = parse_double(c) if isinstance(src, T.StringType) else nan_to_null(c.cast("double"))
        elif typ in ("bigint", "long", "int", "integer"):
            out[name] = parse_double(c).try_cast(typ) if isinstance(df.schema[name].dataType, T.StringType) else c.try_cast(typ)
        else:
            out[name] = c.try_cast(typ)
    return df.withColumns(out)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs column by column with a constant or with another column."""
    out = {}
    for name, v in values.items():
        out[name] = F.coalesce(F.col(name), v if isinstance(v, Column) else F.lit(v))
    return df.withColumns(out)


def column_stats(df: DataFrame, cols: Iterable[str], stat: str = "median") -> dict[str, float | None]:
    """Fit one whole-table statistic per column, for all columns together.

    ``median`` is the exact interpolated median; ``mean`` the arithmetic mean.
    NaN counts as missing. Only the fitted numbers reach the driver.
    """
    cols = list(cols)
    if stat == "median":
        return exact_medians(df, cols)
    row = df.agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute(df: DataFrame, cols: Iterable[str], stat: str = "median", stats: Mapping[str, float | None] | None = None) -> DataFrame:
    """Fill NULL (and NaN) values of numeric columns with a fitted whole-table statistic.

    A column without any value stays NULL. Pass ``stats`` to apply statistics
    fitted on other rows, such as a training set.
    """
    cols = list(cols)
    fitted = dict(stats) if stats is not None else column_stats(df, cols, stat)
    out = {}
    for c in cols:
        v = fitted.get(c)
        base = nan_to_null(F.col(c).cast("double"))
        out[c] = base if v is None else F.coalesce(base, F.lit(float(v)))
    return df.withColumns(out)


def impute_median(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fill missing values with each column's exact median over the whole table."""
    return impute(df, cols, "median")


def impute_mean(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fill missing values with each column's mean over the whole table."""
    return impute(df, cols, "mean")
