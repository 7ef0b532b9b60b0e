"""Session settings that control task sizing. None of them affects exact results."""

from __future__ import annotations

from pyspark.sql import SparkSession

MIN_SHARD_ROWS_KEY = "spark.wedgework.minShardRows"
BROADCAST_BYTES_KEY = "spark.wedgework.broadcastBytes"
TASK_ROWS_KEY = "spark.wedgework.taskRows"

# Limit each key to a quarter of the average partition size to keep partitions balanced.
SHARDS_PER_PARTITION = 4


def min_shard_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never split across tasks."""
    return int(spark.conf.get(MIN_SHARD_ROWS_KEY, "50000"))


def min_block_rows(spark: SparkSession) -> int:
    """Return the row count a Python worker can process faster than Spark can start another job."""
    return min(5 * min_shard_rows(spark), task_rows(spark))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes for DataFrames with a known row count."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, "20000000"))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow numeric rows that one task holds in memory."""
    return int(spark.conf.get(TASK_ROWS_KEY, "3000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_shards(spark: SparkSession) -> int:
    """Return the shard count that distributes one key evenly across the cluster."""
    return SHARDS_PER_PARTITION * shuffle_partitions(spark)
