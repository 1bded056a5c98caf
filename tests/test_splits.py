"""Splits, samples, weights and encoders against SQL over the same tables."""

import pytest

from pitwall.plans import splits as S
from tests.oracle import assert_same

CASES = [
    (S.split_train_test_job, S.SPLIT_TRAIN_TEST_SQL),
    (S.stratified_split_job, S.STRATIFIED_SPLIT_SQL),
    (S.time_series_folds_job, S.TIME_SERIES_FOLDS_SQL),
    (S.upsample_minority_job, S.UPSAMPLE_MINORITY_SQL),
    (S.class_weights_job, S.CLASS_WEIGHTS_SQL),
    (S.ensure_two_classes_job, S.ENSURE_TWO_CLASSES_SQL),
    (S.sample_rows_job, S.SAMPLE_ROWS_SQL),
    (S.shuffle_rows_job, S.SHUFFLE_ROWS_SQL),
    (S.scatter_sample_job, S.SCATTER_SAMPLE_SQL),
    (S.pit_time_vs_gain_sample_job, S.PIT_TIME_VS_GAIN_SAMPLE_SQL),
    (S.standardize_job, S.STANDARDIZE_SQL),
    (S.label_encode_job, S.LABEL_ENCODE_SQL),
    (S.one_hot_encode_job, S.ONE_HOT_ENCODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_shuffle_independent_of_partitioning(spark, sf001):
    from pitwall.sources.tables import read_table

    base = read_table(spark, sf001, "race_results").select("resultId").distinct()
    a = {r.resultId: r.shuffle_rank for r in S.shuffle_rows(base.repartition(1)).collect()}
    b = {r.resultId: r.shuffle_rank for r in S.shuffle_rows(base.repartition(7)).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))
