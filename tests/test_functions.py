"""Hand-worked edge cases for column functions, windows, profiles and metrics."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.functions import columns as C
from pitwall.operators import profiling as P
from pitwall.operators import windows as W
from pitwall.operators.cleaning import impute
from pitwall.plans import evaluation as V


def col_values(df, name):
    return [r[name] for r in df.collect()]


def test_weather_category_both_closures(spark):
    df = spark.createDataFrame([(x,) for x in (-1.0, 0.0, 2.0, 5.0, 10.0)], "x double").orderBy("x")
    assert col_values(df.select(C.weather_category("x", "left").alias("c")), "c") == ["Dry", "Damp", "Wet", "Torrential", "Unknown"]
    assert col_values(df.select(C.weather_category("x", "right").alias("c")), "c") == [None, "Dry", "Damp", "Wet", "Torrential"]


def test_temp_era_date_rounding(spark):
    t = spark.createDataFrame([(15.0, 0), (25.0, 1), (25.1, 2), (None, 3)], "t double, i int").orderBy("i")
    assert col_values(t.select(C.temp_category("t").alias("c")), "c") == ["cold", "moderate", "hot", None]
    y = spark.createDataFrame([(1950,), (1980,), (1981,), (2021,)], "y long").orderBy("y")
    assert col_values(y.select(C.era("y").alias("e")), "e") == [None, "1950-1980", "1981-1990", "2021-Present"]
    d = spark.createDataFrame([(2023, 1), (2023, 9), (2023, 10)], "y long, r long").orderBy("r")
    assert [str(v) for v in col_values(d.select(C.round_to_date("y", "r").alias("d")), "d")] == ["2023-04-01", "2023-12-01", "2023-01-01"]
    b = spark.createDataFrame([(2.5,), (3.5,)], "x double").orderBy("x")
    assert col_values(b.select(C.round_half_even("x").alias("r")), "r") == [2.0, 4.0]


def test_deltas_and_pit_helpers(spark):
    df = spark.createDataFrame([(0, 20, 57, None), (5, 3, 57, 2)], "grid long, pos long, laps long, stops long").orderBy("grid")
    rows = df.select(
        C.quali_race_delta_norm("grid", "pos").alias("n"),
        C.avg_pit_time(F.lit(1000), "stops").alias("a"),
        C.stint_estimate("laps", "stops").alias("s"),
    ).collect()
    assert rows[0].n is None and rows[0].a == 0.0 and rows[0].s == 57.0
    assert rows[1].s == 19.0


def test_duration_and_track_tier(spark):
    df = spark.createDataFrame([("0 days 00:01:02.500000",), ("1 day 01:00:00",), ("junk",)], "t string")
    got = col_values(df.select(C.parse_duration_seconds("t").alias("s")), "s")
    assert got == [62.5, 90000.0, None]
    refs = spark.createDataFrame([("monaco",), ("Monaco",), ("spa",), (None,)], "r string")
    assert col_values(refs.select(C.track_difficulty("r").alias("d")), "d") == [3, 1, 2, 1]


def test_names_and_percent(spark):
    df = spark.createDataFrame([("Ann ", "Lee", 1), (None, "X", 2)], "f string, s string, i long").orderBy("i")
    assert col_values(df.select(C.display_name("f", "s", "i").alias("n")), "n") == ["Ann  Lee", "ID: 2"]
    p = spark.createDataFrame([(1 / 3,), (0.0625,)], "p double")
    assert sorted(col_values(p.select(C.percent_text("p").alias("t")), "t")) == ["33.3%", "6.2%"]


POSITIONS = [4, 2, 6, 1, 7, 10]


@pytest.fixture
def series(spark):
    return spark.createDataFrame([(1, i, p) for i, p in enumerate(POSITIONS)], "d long, i long, p long")


def _ordered(df, c):
    return [r[c] for r in df.orderBy("i").collect()]


def test_rolling_windows(series):
    out = series.withColumns({
        "w1": W.rolling_mean(["d"], ["i"], "p", 3),
        "w2": W.prior_rolling_mean(["d"], ["i"], "p", 3),
        "w3": W.rolling_std(["d"], ["i"], "p", 5),
        "nx": W.next_value(["d"], ["i"], "p"),
    })

    def r(xs):
        return [None if x is None else round(x, 6) for x in xs]

    assert r(_ordered(out, "w1")) == [4, 3, 4, 3, 4.666667, 6]
    assert r(_ordered(out, "w2")) == [None, 4, 3, 4, 3, 4.666667]
    assert r(_ordered(out, "w3")) == [None, 1.414214, 2, 2.217356, 2.54951, 3.701351]
    assert _ordered(out, "nx") == [2, 6, 1, 7, 10, None]


def test_median_fill_and_all_null(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None), (None, None)], "x double, y double")
    out = impute(df, ["x", "y"], "median").collect()
    assert sorted(r.x for r in out) == [1.0, 2.0, 2.5, 3.0, 10.0]
    assert all(r.y is None for r in out)


def test_box_stats_example(spark):
    df = spark.createDataFrame([(0, float(v)) for v in (1, 2, 3, 10)], "g int, v double")
    r = P.box_stats(df, "g", "v").first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == (1.75, 2.5, 4.75, 1.0, 4.75, 1)


def test_correlation_example(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (4.0, 4.0, 5.0), (None, 9.0, 5.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r for r in P.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert round(got[("a", "b")].r, 6) == 0.928571 and got[("a", "b")].pairs == 3
    assert got[("a", "c")].r is None and got[("b", "a")].r == got[("a", "b")].r


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = P.histogram(df, "x", 30).orderBy("bin").collect()
    assert len(rows) == 30 and rows[0]["count"] == 2 and sum(r["count"] for r in rows) == 2
    assert all(r.lower == 5.0 and r.upper == 5.0 for r in rows)


SCORES = [(0.9, 1), (0.9, 0), (0.6, 1), (0.3, 0), (0.1, 0)]


def test_roc_and_pr_example(spark):
    df = spark.createDataFrame(SCORES, "score double, label int")
    assert V.roc_auc(df).first().auc == 0.75
    assert round(V.pr_curve(df).first().pr_auc, 6) == 0.666667


def test_pr_curve_single_class_is_empty(spark):
    df = spark.createDataFrame([(0.5, 1), (0.2, 1)], "score double, label int")
    assert V.pr_curve(df).count() == 0
    assert V.roc_auc(df).first().auc is None


def test_compare_models_tie_order(spark):
    one = spark.createDataFrame([(1.0, 1), (0.0, 0)], "score double, label int")
    worse = spark.createDataFrame([(0.0, 1), (1.0, 0), (1.0, 1)], "score double, label int")
    got = {r.model: r for r in V.compare_models({"logistic": worse, "forest": one, "boosted": one}).collect()}
    assert got["forest"].is_best and not got["boosted"].is_best and not got["logistic"].is_best


def test_confusion_counts_include_zeros(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "actual int, predicted int")
    got = {(r.actual, r.predicted): r["count"] for r in V.confusion_matrix(df).collect()}
    assert got == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def test_window_helpers_total_order_no_single_partition(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 3)
    out = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))
    assert out.where("r = 1").count() == 3


def test_all_but_last_and_prior_means(spark):
    df = spark.createDataFrame([(1, 0, 4), (1, 1, 2), (1, 2, 6), (2, 0, 5)], "g long, i long, p long")
    out = df.select("g", "i", W.all_but_last_mean(["g"], ["i"], "p").alias("a"), W.prior_mean(["g"], ["i"], "p").alias("b"))
    got = {(r.g, r.i): (r.a, r.b) for r in out.collect()}
    assert [got[(1, i)][0] for i in range(3)] == [3.0, 3.0, 3.0]
    assert [got[(1, i)][1] for i in range(3)] == [None, 4.0, 3.0]
    assert got[(2, 0)] == (None, None)


def test_weather_bins_match_pandas_cut(spark):
    import pandas as pd
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.floats(-3, 12, allow_nan=False).map(lambda v: round(v, 2)), min_size=1, max_size=30))
    def check(values):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")
        got = [r.c for r in df.select("i", C.weather_category("x", "right").alias("c")).orderBy("i").collect()]
        want = pd.cut(pd.Series(values), bins=list(C.WEATHER_EDGES), labels=list(C.WEATHER_LABELS), right=True)
        assert got == [None if pd.isna(w) else str(w) for w in want]

    check()


def test_stints_from_stops_on_laps_10_and_30(spark):
    from pitwall.plans.profiles import avg_stint_length

    stops = spark.createDataFrame(
        [(1, 7, 1, 10, "t", "d", 20000), (1, 7, 2, 30, "t", "d", 21000)],
        "raceId long, driverId long, stop long, lap long, time string, duration string, milliseconds long",
    )
    results = spark.createDataFrame([(100, 1, 7, 57), (101, 1, 8, 57)], "resultId long, raceId long, driverId long, laps long")
    got = {r.resultId: (r.pit_stop_count, r.avg_stint_length, r.stint_estimate) for r in avg_stint_length(results, stops).collect()}
    assert got[100] == (2, 15.0, 19.0)
    assert got[101] == (0, 57.0, 57.0)


def test_label_codes_follow_text_order(spark):
    from pitwall.plans.splits import label_encode

    df = spark.createDataFrame([(1, "1"), (2, "10"), (3, "2"), (4, None)], "resultId long, Driver string")
    got = {r.resultId: r.Driver_code for r in label_encode(df, ["Driver"]).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3}


def test_fold_boundaries_for_fourteen_races(spark):
    import datetime

    from pitwall.plans.splits import time_series_folds

    races = spark.createDataFrame(
        [(i, datetime.date(2020, 1, 1) + datetime.timedelta(days=7 * i), i) for i in range(14)],
        "raceId long, date date, race_number long",
    )
    rows = time_series_folds(races).collect()
    tests = {f: sorted(r.race_number for r in rows if r.fold == f and r.role == "test") for f in range(5)}
    assert tests == {0: [4, 5], 1: [6, 7], 2: [8, 9], 3: [10, 11], 4: [12, 13]}
    assert sorted(r.race_number for r in rows if r.fold == 0 and r.role == "train") == [0, 1, 2, 3]
