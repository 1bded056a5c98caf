"""Winner picks that know earlier races only."""

import pytest
from pyspark.sql import functions as F

from pitwall.plans import backtest as B
from pitwall.plans.splits import race_numbers, time_series_folds
from pitwall.sources.tables import read_tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_tables(spark, sf001, ["race_results", "races"])


@pytest.fixture(scope="module")
def picks(tables):
    return {r.raceId: r for r in B.winner_backtest(tables["race_results"], tables["races"]).collect()}


def test_every_test_race_has_a_pick(tables, picks):
    folds = time_series_folds(race_numbers(tables["race_results"], tables["races"])).where("role = 'test'").collect()
    assert {(r.fold, r.raceId) for r in folds} == {(r.fold, r.raceId) for r in picks.values()} and len(folds) == len(picks)
    results = tables["race_results"].dropDuplicates().toPandas()
    for race, entries in results[results.raceId.isin(picks)].groupby("raceId"):
        pick = picks[race]
        assert 0 <= pick.win_probability <= 1 and pick.driverId in set(entries.driverId)
        assert pick.pick_won == (pick.driverId in set(entries[entries.positionOrder == 1].driverId))
        assert pick.pole_won == bool(((entries.positionOrder == 1) & (entries.grid == 1)).any())


def test_picks_beat_chance(spark, sf01):
    """Hundreds of test races: a random entrant would win one in twenty."""
    t = read_tables(spark, sf01, ["race_results", "races"])
    picks = B.winner_backtest(t["race_results"], t["races"], classifier=B.winner_classifier(trees=20)).toPandas()
    assert len(picks) >= 100 and picks.pick_won.mean() > 0.2


def test_a_result_changes_no_earlier_pick(tables, picks):
    """The finishing order of one test race is turned around; picks up to that race stay."""
    numbers = {r.raceId: r.race_number for r in race_numbers(tables["race_results"], tables["races"]).collect()}
    race = sorted(picks, key=numbers.get)[len(picks) // 2]
    turned = F.when(F.col("raceId") == race, 40 - F.col("positionOrder")).otherwise(F.col("positionOrder"))
    changed = tables["race_results"].withColumn("positionOrder", turned)
    for r in B.winner_picks(changed, tables["races"]).collect():
        if numbers[r.raceId] <= numbers[race]:
            assert (r.driverId, r.win_probability) == (picks[r.raceId].driverId, picks[r.raceId].win_probability)


def test_entrants_know_earlier_races_only(spark):
    """Made-up results of one driver: two entries in the second race count as one entrant."""
    races = spark.sql("SELECT id AS raceId, date_add(DATE'2019-11-01', CAST(id * 40 AS INT)) AS date FROM range(1, 4)")
    rows = [(1, 1, 9, 5, 3, 1), (2, 2, 9, 5, 0, 4), (3, 2, 9, 5, 2, 2), (4, 3, 9, 6, 0, 1), (5, 3, 8, 6, 1, 2)]
    results = spark.createDataFrame(rows, "resultId long, raceId long, driverId long, constructorId long, grid long, positionOrder long")
    found = {(r.raceId, r.driverId): r for r in B.race_entrants(results, races).collect()}
    assert len(found) == 4 and found[1, 9].driver_finish is None
    assert found[2, 9].driver_finish == 1 and found[2, 9].grid_slot == 2 and found[2, 9].win == 0
    assert found[3, 9].driver_finish == 2 and found[3, 9].driver_won == 0.5 and found[3, 9].grid_slot == 3 and found[3, 9].team_finish is None
