"""Inputs of the field position model."""

from pitwall.plans import entries as E
from pitwall.plans import scoring as S
from pitwall.sources.tables import read_tables


def test_field_history_adds_race_time_and_lap_rank(spark, sf0001):
    t = read_tables(spark, sf0001, [*E.ENTRY_TABLES, "circuits"])
    got = {r.resultId: (r.milliseconds, r.rank) for r in S.field_history(t).select("resultId", *S.RACE_PACE).collect()}
    results = t["race_results"].select("resultId", "milliseconds", "rank").distinct().collect()
    assert got == {r.resultId: (r.milliseconds, r.rank) for r in results if r.resultId in got}
    assert any(time is not None for time, _ in got.values())
    assert len(got) == E.feature_history(t).count()
