"""Where jobs keep the tables and models they store for later jobs.

Stored outputs live under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor and every later job sees
them and a lost executor loses nothing. Outputs of different input datasets
are kept apart by a key derived from the dataset's root path.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode
    session without that setting gets a fresh folder of its own, which is
    then also registered as the session's checkpoint folder; a cluster
    session without it is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running jobs"
        )
    root = tempfile.mkdtemp(prefix="pitwall-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", root)
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def dataset_key(root: str) -> str:
    """Short stable key for an input dataset root path."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, data_root: str, name: str) -> str:
    """Path of stored output ``name`` derived from the dataset at ``data_root``.

    The library version is part of the path, so outputs stored by another
    version (another feature definition or model) are never read back.
    """
    from pitwall import __version__

    return f"{shared_root(spark)}/pitwall/{__version__}/{dataset_key(data_root)}/{name}"


def new_run_dir(spark: SparkSession, data_root: str, name: str) -> str:
    """A fresh folder for one run of a job, for outputs that must not mix runs."""
    import uuid

    return output_path(spark, data_root, f"runs/{name}/{uuid.uuid4().hex}")


def materialize(df):
    """Write a DataFrame once to the shared checkpoint folder and continue from it.

    Used where several actions (fitting statistics, counts, pipeline stages)
    read the same derived table: they read the stored copy instead of
    recomputing its joins and windows, and the lineage is cut, so a lost
    executor re-reads files rather than recomputing the whole plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_for_fitting(df):
    """Materialize the rows an iterative estimator passes over many times,
    spread evenly over the application's cores.

    Adaptive execution may coalesce a small derived table into one or two
    partitions; an estimator would then run every pass in one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return materialize(df.repartition(parallelism))
