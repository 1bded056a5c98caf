"""Generic operators: schema conforming, suffix joins, sorting, unions, coercion."""

from pitwall.operators.cleaning import coerce_types, conform_schema, drop_nulls, project, select_matching
from pitwall.operators.relational import join_with_suffixes, sort_rows, top_k, union_all


def test_conform_schema_renames_fills_and_reports(spark):
    df = spark.createDataFrame([(1, 2.0, None), (2, None, 3.0)], "race_id long, Rainfall double, Precipitation double")
    out = conform_schema(
        df,
        aliases={"raceId": ["race_id"], "rainfall": ["Rainfall", "Precipitation"]},
        defaults={"temperature": 20.0, "grid": 20},
    )
    got = sorted((r.raceId, r.rainfall, r.temperature, r.grid) for r in out.collect())
    assert got == [(1, 2.0, 20.0, 20), (2, 3.0, 20.0, 20)]
    import pytest

    with pytest.raises(ValueError, match="laps"):
        conform_schema(df, required=["laps"])


def test_join_with_suffixes(spark):
    a = spark.createDataFrame([(1, "x")], "k long, name string")
    b = spark.createDataFrame([(1, "y"), (None, "z")], "k long, name string")
    out = join_with_suffixes(a, b, ["k"], "left", ("_race", "_circuit"))
    assert out.columns == ["k", "name_race", "name_circuit"]
    assert [tuple(r) for r in out.collect()] == [(1, "x", "y")]


def test_sort_nulls_last_both_ways(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "v long")
    assert [r.v for r in sort_rows(df, ["v"]).collect()] == [1, 2, None]
    assert [r.v for r in sort_rows(df, ["v"], False).collect()] == [2, 1, None]
    assert [r.v for r in top_k(df, ["v"], 1, False).collect()] == [2]


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "a")], "k long, v string")
    b = spark.createDataFrame([(1,)], "k long")
    got = sorted(((r.k, r.v) for r in union_all(a, a, b).collect()), key=lambda t: (t[0], t[1] or ""))
    assert got == [(1, None), (1, "a"), (1, "a")]


def test_coerce_and_select(spark):
    df = spark.createDataFrame([(" 2.5 ", "x", 1), ("abc", "y", None)], "s string, t string, n long")
    out = coerce_types(df, {"s": "double"})
    assert [r.s for r in out.orderBy("t").collect()] == [2.5, None]
    assert select_matching(out, name_contains="S").columns == ["s"]
    assert drop_nulls(out, ["n"]).count() == 1
    assert project(out, drop=["t", "missing"], rename={"n": "count", "zz": "q"}).columns == ["s", "count"]
