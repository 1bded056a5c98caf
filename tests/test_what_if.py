"""What-if requests: typing, gaps, and predictions that depend on their own request only."""

import pytest

from pitwall.plans import entries as E
from pitwall.plans import models as M
from pitwall.plans import what_if as W
from pitwall.sources.tables import read_tables
from pitwall.store import materialize


@pytest.fixture(scope="module")
def history(spark, sf001):
    return materialize(E.form_features(read_tables(spark, sf001, ["race_results", "races", "drivers", "constructors", "circuits", "weather"])))


@pytest.fixture(scope="module")
def requests(spark, history):
    """Made-up requests: complete, with words for numbers, with gaps, and for unknown names."""
    known = history.where("Driver is not null and rolling_3race_avg is not null").orderBy("resultId").first()
    names = {"Driver": known.Driver, "raceName": known.raceName, "Team": known.Team}
    numbers = dict.fromkeys(M.POSITION_NUMERIC, "2.5")
    return W.request_table(spark, [
        names | numbers, names | numbers | {"grid": "pole", "rolling_3race_avg": "good"}, names | {"grid": " 3 ", "rolling_3race_avg": " "},
        {"Driver": "Nobody", "raceName": known.raceName, "grid": 7}, {},
    ])


def test_gaps_are_filled_from_history(history, requests):
    typed = {r.request_id: r for r in W.typed_requests(requests, history).collect()}
    rows = history.toPandas()
    medians = rows[M.POSITION_NUMERIC].astype(float).median()
    name = typed[1].Driver
    assert all(typed[1][c] == 2.5 for c in M.POSITION_NUMERIC)
    assert typed[2].grid == medians.grid and typed[2].rolling_3race_avg == medians.rolling_3race_avg
    assert typed[3].grid == 3 and typed[3].weather_temp == pytest.approx(medians.weather_temp)
    assert typed[3].rolling_3race_avg == pytest.approx(rows[rows.Driver == name].rolling_3race_avg.mean(), abs=0.051)
    assert typed[4].grid == 7 and typed[5].rolling_3race_avg == pytest.approx(medians.rolling_3race_avg, abs=0.051)
    assert len(typed) == 5


def test_predictions_do_not_depend_on_other_requests(spark, sf001, history, requests):
    together = {r.request_id: r for r in W.what_if_positions(spark, sf001, requests, history).collect()}
    alone = W.what_if_positions(spark, sf001, requests.where("request_id = 3"), history).first()
    assert alone.predicted_position == together[3].predicted_position and alone.place == 1
    assert together[5].place == 1 and together[5].raceName is None
    assert sorted(together[i].place for i in (1, 2, 3, 4)) == [1, 2, 3, 4]
    assert all(r.shown_position == f"P {round(r.predicted_position)}" for r in together.values())
