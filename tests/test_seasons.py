"""Season standings and stint pace against SQL over the same tables."""

import pytest

from pitwall.plans import seasons as S
from tests.oracle import assert_same

CASES = [
    (S.driver_standings_job, S.DRIVER_STANDINGS_SQL),
    (S.constructor_standings_job, S.CONSTRUCTOR_STANDINGS_SQL),
    (S.stint_pace_job, S.STINT_PACE_SQL),
    (S.standings_after_round_job, S.STANDINGS_AFTER_ROUND_SQL),
    (S.teammate_comparison_job, S.TEAMMATE_COMPARISON_SQL),
    (S.grid_influence_job, S.GRID_INFLUENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
