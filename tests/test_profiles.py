"""Profiling and aggregation jobs against SQL over the same tables."""

import pytest

from pitwall.operators.profiling import describe_text
from pitwall.plans import profiles as P
from tests.oracle import assert_same

CASES = [
    (P.track_difficulty_score_job, P.TRACK_DIFFICULTY_SCORE_SQL),
    (P.career_summary_job, P.CAREER_SUMMARY_SQL),
    (P.global_stats_job, P.GLOBAL_STATS_SQL),
    (P.position_gain_wet_dry_job, P.POSITION_GAIN_WET_DRY_SQL),
    (P.top_winners_job, P.TOP_WINNERS_SQL),
    (P.recent_profile_job, P.RECENT_PROFILE_SQL),
    (P.recent_pit_profile_job, P.RECENT_PIT_PROFILE_SQL),
    (P.null_profile_job, P.NULL_PROFILE_SQL),
    (P.describe_columns_job, P.DESCRIBE_COLUMNS_SQL),
    (P.describe_text_columns_job, P.DESCRIBE_TEXT_COLUMNS_SQL),
    (P.correlation_matrix_job, P.CORRELATION_MATRIX_SQL),
    (P.filled_correlation_matrix_job, P.FILLED_CORRELATION_MATRIX_SQL),
    (P.value_counts_job, P.VALUE_COUNTS_SQL),
    (P.box_stats_job, P.BOX_STATS_SQL),
    (P.histogram_job, P.HISTOGRAM_SQL),
    (P.density_job, P.DENSITY_SQL),
    (P.group_mean_ci_job, P.GROUP_MEAN_CI_SQL),
    (P.era_pit_stops_job, P.ERA_PIT_STOPS_SQL),
    (P.distinct_values_job, P.DISTINCT_VALUES_SQL),
    (P.impute_median_job, P.IMPUTE_MEDIAN_SQL),
    (P.impute_mean_job, P.IMPUTE_MEAN_SQL),
    (P.column_defaults_job, P.COLUMN_DEFAULTS_SQL),
    (P.scenario_defaults_job, P.SCENARIO_DEFAULTS_SQL),
    (P.stint_lengths_job, P.STINT_LENGTHS_SQL),
    (P.avg_stint_length_job, P.AVG_STINT_LENGTH_SQL),
    (P.weather_race_summary_job, P.WEATHER_RACE_SUMMARY_SQL),
    (P.weather_categories_job, P.WEATHER_CATEGORIES_SQL),
    (P.weather_clean_job, P.WEATHER_CLEAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_text_summary_of_odd_columns(spark):
    """A column of ties, one without values, and text that differs only in spaces and accents."""
    rows = [("b", None, "e"), ("a", None, "é"), ("b", None, "e "), ("a", None, "e"), (None, None, "")]
    found = describe_text(spark.createDataFrame(rows, "x string, y string, z string")).collect()
    assert sorted(map(tuple, found)) == [("x", 4, 2, "a", 2), ("y", 0, 0, None, None), ("z", 5, 4, "e", 2)]
    assert describe_text(spark.range(2)).count() == 0
