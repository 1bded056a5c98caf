"""Exact quantiles, by counting all values and by closing in on the wanted ranks."""

import random

import numpy as np
import pytest

from pitwall.operators import quantiles as Q

SHARES = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("counted", [1_000_000, 40, 0])
def test_equals_sorted_values(spark, monkeypatch, counted):
    """Odd and even numbers of values, ties, missing and infinite values, one value, none."""
    monkeypatch.setattr(Q, "COUNTED_VALUES", counted)
    monkeypatch.setattr(Q, "ACCURACY", 100)
    rng = random.Random(8)
    columns = {
        "odd": [rng.gauss(0, 1e6) for _ in range(3001)], "even": [rng.random() for _ in range(3000)] + [None],
        "tied": [rng.choice([1.0, 1.0, 1.0, 2.5, 7.0]) for _ in range(3000)] + [float("nan")], "half": [0.0] * 1500 + [1.0] * 1500 + [None],
        "ends": [float("-inf"), *[rng.gauss(0, 1) for _ in range(2999)], float("inf")], "one": [4.0] + [None] * 3000, "none": [None] * 3001,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c} x` double" for c in columns)).repartition(5)
    found = Q.exact_quantiles(df, df.columns, SHARES)
    for name, values in columns.items():
        values = [v for v in values if v is not None and v == v]
        if not values:
            assert found[f"{name} x"] == [None] * len(SHARES)
            continue
        assert found[f"{name} x"][2] == pytest.approx(float(np.median(values)), rel=1e-12)
        if name != "ends":
            assert found[f"{name} x"] == pytest.approx(list(np.quantile(values, SHARES)), rel=1e-9)


def test_no_rows(spark):
    assert Q.exact_medians(spark.createDataFrame([], "x int"), ["x"]) == {"x": None}
