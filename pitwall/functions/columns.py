"""Scalar column expressions used across the racing jobs.

Every function takes and returns ``Column`` objects, so the work stays in
Spark's generated code rather than in Python.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


def win_flag(position: ColumnOrName) -> Column:
    """1 when the finishing order is 1, else 0 (also when it is missing)."""
    return F.when(_c(position) == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def wet_flag(rainfall: ColumnOrName) -> Column:
    """1 when rainfall is positive (booleans count as 0/1), else 0; missing gives 0."""
    return F.when(_c(rainfall).cast("double") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def position_gain(grid: ColumnOrName, position: ColumnOrName) -> Column:
    """Places gained from grid to finish: grid - positionOrder."""
    return _c(grid) - _c(position)


def quali_race_delta(grid: ColumnOrName, position: ColumnOrName) -> Column:
    """Places lost from grid to finish: positionOrder - grid."""
    return _c(position) - _c(grid)


def quali_race_delta_norm(grid: ColumnOrName, position: ColumnOrName) -> Column:
    """Places lost relative to the grid slot; NULL for a grid of 0."""
    return F.try_divide(quali_race_delta(grid, position).cast("double"), _c(grid).cast("double"))


def avg_pit_time(total: ColumnOrName, stops: ColumnOrName) -> Column:
    """Mean stationary time per stop, 0.0 when there were no stops."""
    return (
        F.when(_c(stops) > 0, _c(total).cast("double") / _c(stops).cast("double"))
        .otherwise(F.lit(0.0))
    )


def stint_estimate(laps: ColumnOrName, stops: ColumnOrName) -> Column:
    """Laps divided by the number of stints: laps / (stops + 1), missing stops as 0."""
    return _c(laps).cast("double") / (F.coalesce(_c(stops), F.lit(0)) + 1).cast("double")


# Weights of rainfall and of temperature-when-wet in the weather impact score.
WEATHER_IMPACT_WEIGHTS = (0.7, 0.3)


def weather_impact(
    rainfall: ColumnOrName,
    temperature: ColumnOrName,
    is_wet: ColumnOrName,
    weights: tuple[float, float] = WEATHER_IMPACT_WEIGHTS,
) -> Column:
    """Weather impact score: w_rain * rainfall + w_temp * temperature * is_wet."""
    w_rain, w_temp = weights
    return F.lit(w_rain) * _c(rainfall) + F.lit(w_temp) * _c(temperature) * _c(is_wet)


# Weather impact category edges and labels: -1, 0, 2, 5, 10 into four bands.
WEATHER_EDGES = (-1.0, 0.0, 2.0, 5.0, 10.0)
WEATHER_LABELS = ("Dry", "Damp", "Wet", "Torrential")


def weather_category(impact: ColumnOrName, closed: str = "right") -> Column:
    """Bin a weather impact score into Dry, Damp, Wet and Torrential.

    ``closed='right'`` uses bins (a, b] and NULL outside them;
    ``closed='left'`` uses bins [a, b) and 'Unknown' outside them.
    """
    x = _c(impact)
    edges = WEATHER_EDGES
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], WEATHER_LABELS):
        cond = (x > lo) & (x <= hi) if closed == "right" else (x >= lo) & (x < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if closed == "right":
        return expr.otherwise(F.lit(None).cast("string"))
    return expr.otherwise(F.lit("Unknown"))


def temp_category(temperature: ColumnOrName) -> Column:
    """'cold' up to 15, 'moderate' up to 25, 'hot' above; NULL stays NULL."""
    t = _c(temperature)
    return (
        F.when(t <= 15, F.lit("cold"))
        .when(t <= 25, F.lit("moderate"))
        .when(t > 25, F.lit("hot"))
        .otherwise(F.lit(None).cast("string"))
    )


# Racing eras: right-closed bins over the season year, the last one open-ended.
ERA_BINS = (
    (1950, 1980, "1950-1980"),
    (1980, 1990, "1981-1990"),
    (1990, 2000, "1991-2000"),
    (2000, 2010, "2001-2010"),
    (2010, 2020, "2011-2020"),
    (2020, None, "2021-Present"),
)


def era(year: ColumnOrName, include_lowest: bool = False) -> Column:
    """Racing era of a season with right-closed bins; 1950 and earlier give NULL.

    ``include_lowest`` puts 1950 itself into the first era.
    """
    y = _c(year)
    expr = None
    for i, (lo, hi, label) in enumerate(ERA_BINS):
        lower = (y >= lo) if (include_lowest and i == 0) else (y > lo)
        cond = lower if hi is None else lower & (y <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def lookup_value(col: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Map values through a small literal dictionary, with a default for misses."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    looked = F.try_element_at(F.create_map(*pairs), _c(col))
    return looked if default is None else F.coalesce(looked, F.lit(default))


# Track difficulty tiers by circuitRef; every other circuit is tier 1.
TRACK_TIERS = {
    "monaco": 3,
    "marina_bay": 3,
    "hungaroring": 3,
    "spa": 2,
    "silverstone": 2,
    "interlagos": 2,
}


def track_difficulty(circuit_ref: ColumnOrName) -> Column:
    """Track difficulty tier (3, 2 or 1) from the exact, case-sensitive circuitRef."""
    return lookup_value(circuit_ref, TRACK_TIERS, 1).cast("int")


def full_name(forename: ColumnOrName, surname: ColumnOrName) -> Column:
    """forename + ' ' + surname, kept exactly as stored; NULL if either is NULL."""
    return F.concat(_c(forename), F.lit(" "), _c(surname))


def display_name(forename: ColumnOrName, surname: ColumnOrName, driver_id: ColumnOrName) -> Column:
    """Full name, or 'ID: <driverId>' when the driver or a name part is unknown."""
    return F.coalesce(
        full_name(forename, surname), F.concat(F.lit("ID: "), _c(driver_id).cast("string"))
    )


def round_to_date(year: ColumnOrName, rnd: ColumnOrName) -> Column:
    """Approximate race date: first day of month ((round + 2) mod 12) + 1 of the year."""
    month = F.pmod(_c(rnd) + 2, F.lit(12)) + 1
    return F.make_date(_c(year).cast("int"), month.cast("int"), F.lit(1))


def parse_date(col: ColumnOrName) -> Column:
    """Parse ISO date text; an unparseable value becomes NULL."""
    c = _c(col)
    return c.cast("string").try_cast("date")


# 'D days HH:MM:SS.ffffff' session time, as written by the timing feed.
_DURATION_RE = r"^\s*(-?\d+) days? (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)\s*$"


def parse_duration_seconds(col: ColumnOrName) -> Column:
    """Seconds of a 'D days HH:MM:SS.ffffff' duration; NULL when it does not parse."""
    c = _c(col)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _DURATION_RE, i).cast("double")

    secs = part(1) * 86400.0 + part(2) * 3600.0 + part(3) * 60.0 + part(4)
    return F.when(c.rlike(_DURATION_RE), secs)


def parse_double(col: ColumnOrName) -> Column:
    """Decimal text to double: surrounding white space ignored; anything else becomes NULL."""
    trimmed = F.btrim(_c(col).cast("string"), F.lit(" \t\n\x0b\f\r\u00a0"))
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), trimmed.try_cast("double"))


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace NaN by NULL in a double column."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(col: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even (2.5 gives 2, 3.5 gives 4)."""
    return F.bround(_c(col), digits)


def percent_text(probability: ColumnOrName, digits: int = 1) -> Column:
    """Probability as percentage text with ``digits`` decimals, e.g. '33.3%'."""
    pct = F.bround(_c(probability) * 100.0, digits)
    return F.format_string(f"%.{digits}f%%", pct)


def yes_no(flag: ColumnOrName) -> Column:
    """'Yes' for a true condition, 'No' otherwise."""
    return F.when(_c(flag), F.lit("Yes")).otherwise(F.lit("No"))


def unit_hash(key: ColumnOrName, seed: int = 42) -> Column:
    """Reproducible hash of a key: first 8 hex digits of md5('<seed>:<key>') as a number.

    Independent of partitioning and of the engine, so splits and samples built
    on it are the same on every run and every cluster.
    """
    text = F.concat(F.lit(f"{seed}:"), _c(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


HASH_SPACE = 2**32


def gaussian_kernel(u: Column) -> Column:
    """Standard normal density at u."""
    return F.exp(-(u * u) / 2.0) / math.sqrt(2.0 * math.pi)
