"""Point-in-time features do not see the race they describe or any later one,
and chunked windows agree with a straightforward pandas computation."""

import os

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.operators.windows import split_window
from pitwall.plans import entries as E
from pitwall.sources.tables import SCHEMAS, read_table

FORM_TABLES = ["race_results", "races", "drivers", "constructors", "circuits", "weather"]


def _copy_with_changed_race(spark, src, dst, race_id):
    for name in FORM_TABLES:
        df = read_table(spark, src, name)
        if name == "race_results":
            # Reverse the finishing order of one race.
            n = df.where(F.col("raceId") == race_id).agg(F.max("positionOrder")).first()[0]
            df = df.withColumn(
                "positionOrder",
                F.when(F.col("raceId") == race_id, F.lit(n + 1) - F.col("positionOrder")).otherwise(F.col("positionOrder")),
            )
        df.write.mode("overwrite").parquet(os.path.join(dst, f"{name}.parquet"))


def test_changing_a_race_changes_no_earlier_feature(spark, sf001, tmp_path):
    races = read_table(spark, sf001, "races").where("year >= 2018").orderBy(F.col("date").desc(), F.col("raceId").desc())
    late = races.select("raceId", "date").collect()[len(races.collect()) // 3]
    changed = str(tmp_path / "changed")
    _copy_with_changed_race(spark, sf001, changed, late.raceId)
    cols = ["rolling_3race_avg", "track_avg_position", "team_rolling_avg", "season_progress", "grid"]

    def features(root):
        t = {n: read_table(spark, root, n) for n in FORM_TABLES}
        f = E.form_features(t)
        res = t["race_results"].select("resultId", "raceId").dropDuplicates(["resultId"])
        dated = f.join(res, "resultId").join(t["races"].select("raceId", "date"), "raceId")
        upto = dated.where((F.col("date") < F.lit(late.date)) | (F.col("raceId") == late.raceId))
        return {r.resultId: tuple(r[c] for c in cols) for r in upto.collect()}

    before, after = features(sf001), features(changed)
    assert before and before.keys() == after.keys()
    assert before == after


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(2000, 2004), st.integers(1, 20)), min_size=1, max_size=60))
def test_split_window_matches_pandas_rolling(spark, rows):
    data = [(i, d, y, i, p) for i, (d, y, p) in enumerate(rows)]
    # Sequence order must follow the season: sort by (season, id) to number the rows.
    data = sorted(data, key=lambda r: (r[2], r[0]))
    data = [(rid, d, y, seq, p) for seq, (rid, d, y, _, p) in enumerate(data)]
    df = spark.createDataFrame(data, "resultId long, driverId long, year long, seq long, pos long")
    out = split_window(df, ["driverId"], ["seq"], "year", {
        "prior3": (lambda w: F.avg("pos").over(w.rowsBetween(-3, -1)), "back"),
        "nxt": (lambda w: F.lead("pos").over(w), "ahead"),
    }, before=3, after=1).toPandas().set_index("resultId").sort_index()
    pdf = pd.DataFrame(data, columns=["resultId", "driverId", "year", "seq", "pos"]).sort_values("seq")
    g = pdf.groupby("driverId")["pos"]
    pdf["prior3"] = g.transform(lambda s: s.shift(1).rolling(3, min_periods=1).mean())
    pdf["nxt"] = g.shift(-1)
    want = pdf.set_index("resultId").sort_index()
    pd.testing.assert_series_equal(out["prior3"].astype(float), want["prior3"].astype(float), check_names=False)
    pd.testing.assert_series_equal(out["nxt"].astype(float), want["nxt"].astype(float), check_names=False)


def test_schemas_cover_every_table():
    assert set(FORM_TABLES) <= set(SCHEMAS)
