"""Physical-plan properties: Spark-native expressions, pushed filters, pruned scans."""

import contextlib
import io

import pytest

from pitwall.plans import entries as E
from pitwall.plans import ingest as I
from pitwall.plans import profiles as P
from pitwall.plans import seasons as SE
from pitwall.plans import splits as S
from pitwall.plans import timing as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    E.pre_race_form_and_stops_job, E.form_features_job, E.next_race_features_job, E.season_winners_job,
    P.career_summary_job, P.describe_columns_job, P.box_stats_job, P.stint_lengths_job, P.weather_clean_job,
    S.shuffle_rows_job, S.sample_rows_job, S.time_series_folds_job,
    T.fastest_laps_job, T.lap_telemetry_summary_job, T.late_telemetry_job, T.approx_speed_quantiles_job,
    I.parse_race_feeds_job, I.feed_results_job, SE.stint_pace_job, SE.driver_standings_job,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_entry_pages_is_the_python_step(spark, sf0001):
    assert "MapInPandas" in plan_text(I.entry_table_cells_job(spark, sf0001))


def test_year_filter_and_projection_reach_the_scan(spark, sf0001):
    text = plan_text(E.season_winners_job(spark, sf0001))
    assert "EqualTo(year,2023)" in text
    text = plan_text(P.career_summary_job(spark, sf0001))
    assert "ReadSchema: struct<resultId:bigint,driverId:bigint,positionOrder:bigint,points:double>" in text


def test_flagship_reads_its_windowed_table_once(spark, sf0001):
    text = plan_text(E.pre_race_form_and_stops_job(spark, sf0001))
    # The windowed entries are checkpointed; the final plan scans them and
    # recomputes only the season-edge rows, never the parquet results.
    assert "Scan parquet" not in text
    assert "Union" in text
