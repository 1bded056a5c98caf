"""Entry tables and form features against SQL over the same tables."""

import pytest

from pitwall.plans import entries as E
from tests.oracle import assert_same

CASES = [
    (E.pit_stop_summary_job, E.PIT_STOP_SUMMARY_SQL),
    (E.pre_race_form_and_stops_job, E.PRE_RACE_FORM_AND_STOPS_SQL),
    (E.merged_race_entries_job, E.MERGED_ENTRIES_SQL),
    (E.processed_race_entries_job, E.PROCESSED_ENTRIES_SQL),
    (E.enhanced_win_features_job, E.ENHANCED_WIN_FEATURES_SQL),
    (E.form_features_job, E.FORM_FEATURES_SQL),
    (E.form_features_unlagged_job, E.FORM_FEATURES_UNLAGGED_SQL),
    (E.next_race_features_job, E.NEXT_RACE_FEATURES_SQL),
    (E.clean_history_job, E.CLEAN_HISTORY_SQL),
    (E.season_winners_job, E.SEASON_WINNERS_SQL),
    (E.pre_race_win_features_job, E.PRE_RACE_WIN_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
