"""Recommended Spark settings for running the jobs on a cluster.

    from pitwall.config import recommended
    builder = SparkSession.builder
    for key, value in recommended().items():
        builder = builder.config(key, value)

Adaptive execution sizes shuffle partitions from the data and splits skewed
join partitions; the RocksDB state store keeps the streams' de-duplication
and aggregation state off the JVM heap, so state can outgrow memory.
"""

from __future__ import annotations


def recommended(shuffle_partitions: int = 2000, partition_bytes: str = "256m") -> dict[str, str]:
    """Settings for large inputs; ``shuffle_partitions`` is the upper bound adaptive
    execution starts from before coalescing to ``partition_bytes`` per task."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        # Joins and windows may share a shuffle on part of their keys.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
