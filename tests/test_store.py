"""Stored outputs: versioned per-dataset paths, checkpointed tables, fresh run folders."""

from pitwall import __version__
from pitwall.store import dataset_key, materialize, new_run_dir, output_path, shared_root


def test_output_paths_are_versioned_and_per_dataset(spark):
    a = output_path(spark, "/data/one", "tables")
    b = output_path(spark, "/data/two/", "tables")
    assert a.startswith(shared_root(spark)) and f"/pitwall/{__version__}/" in a
    assert a != b and dataset_key("/data/one") == dataset_key("/data/one/")
    assert new_run_dir(spark, "/data/one", "x") != new_run_dir(spark, "/data/one", "x")


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").where("id % 3 = 0")
    m = materialize(df)
    assert sorted(tuple(r) for r in m.collect()) == sorted(tuple(r) for r in df.collect())
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        m.explain()
    assert "Filter" not in buf.getvalue() and "Range" not in buf.getvalue()
