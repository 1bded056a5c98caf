"""Chunked per-key windows equal one window per key, including a hot key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.windows import mean_so_far, partition_mean, split_window


def _rows():
    rng = random.Random(7)
    out, rid = [], 0
    for driver, n in ((1, 400), (2, 7), (3, 1), (4, 30)):
        for i in range(n):
            rid += 1
            year = 2000 + (i * 13) // max(n, 1) if driver != 3 else 2005
            out.append((rid, driver, year, i, rng.randint(1, 20)))
    # A season with a single entry, and seasons with fewer rows than the frame.
    out.append((rid + 1, 2, 1990, -1, 5))
    return out


def test_split_window_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "resultId long, driverId long, year long, seq long, pos long")
    order = ["seq", "resultId"]
    outputs = {
        "prior3": (lambda w: F.avg("pos").over(w.rowsBetween(-3, -1)), "back"),
        "std5": (lambda w: F.stddev_samp("pos").over(w.rowsBetween(-4, 0)), "back"),
        "nxt": (lambda w: F.lead("pos").over(w), "ahead"),
    }
    got = split_window(df, ["driverId"], order, "year", outputs, before=4, after=1)
    plain = Window.partitionBy("driverId").orderBy(*order)
    want = df.withColumns({name: fn(plain) for name, (fn, _) in outputs.items()})
    g = {r.resultId: (r.prior3, r.std5, r.nxt) for r in got.collect()}
    e = {r.resultId: (r.prior3, r.std5, r.nxt) for r in want.collect()}
    assert g.keys() == e.keys()
    for k in e:
        for a, b in zip(g[k], e[k]):
            assert (a is None and b is None) or abs(a - b) < 1e-9, (k, g[k], e[k])


def test_means_of_hot_keys_match_plain_windows(spark):
    """One driver holds most rows; missing values count in neither form."""
    df = spark.createDataFrame(_rows(), "resultId long, driverId long, year long, seq long, pos long")
    df = df.withColumn("pos", F.when(F.col("resultId") % 11 != 0, F.col("pos")))
    order = ["seq", "resultId"]
    plain = Window.partitionBy("driverId").orderBy(*order)
    for current in (False, True):
        got = mean_so_far(df, ["driverId"], "year", order, "pos", "mean", current=current)
        want = df.withColumn("mean", F.avg("pos").over(plain.rowsBetween(Window.unboundedPreceding, 0 if current else -1)))
        assert got.columns == want.columns and sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    whole = df.withColumn("mean", F.avg("pos").over(Window.partitionBy("driverId")))
    assert {r.resultId: r.mean for r in partition_mean(df, ["driverId"], "pos", "mean").collect()} == {r.resultId: r.mean for r in whole.collect()}
