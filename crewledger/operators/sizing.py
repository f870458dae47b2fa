"""Helpers for sizing broadcasts and tasks, and for reading distinct values from setup tables."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, sort_array

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_IDS = 2_000_000
MAX_ROWS_PER_GROUP = 100_000

# Spark config key for the target bytes of row data per task in a large stage.
TASK_BYTES_SETTING = "spark.crewledger.taskBytes"
_TASK_BYTES = 128 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Assumes the rows are narrow."""
    return broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def estimate_task_count(spark: SparkSession, memory_bytes: int) -> int | None:
    """Estimate the task count for a stage holding ``memory_bytes``, or None if one task is enough.

    Adaptive query execution relies on compressed shuffle size, which is a poor estimate of the
    memory that rows need once they are deserialized, expanded, sorted and grouped.
    """
    task_count = math.ceil(
        memory_bytes / int(spark.conf.get(TASK_BYTES_SETTING, None) or _TASK_BYTES)
    )
    return (
        max(task_count, spark.sparkContext.defaultParallelism)
        if task_count > 1
        else None
    )


def repartition_by_memory(
    df: DataFrame, keys: Sequence[str], memory_bytes: int
) -> DataFrame:
    """Repartition by key if needed, using ``estimate_task_count`` on the next stage's memory."""
    task_count = estimate_task_count(df.sparkSession, memory_bytes)
    return df.repartition(task_count, *keys) if task_count else df


def has_large_group(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_ROWS_PER_GROUP
) -> bool:
    """Check whether any group exceeds ``max_rows``, the limit for sorting in a single task."""
    return not df.groupBy(*keys).count().where(col("count") > max_rows).isEmpty()


def distinct_values_array(df: DataFrame, column: str) -> Column:
    """Return a scalar subquery with a setup column's distinct non-null values as a sorted array."""
    return df.select(sort_array(collect_set(column))).scalar()


def collect_partition_values(df: DataFrame, column: str) -> list:
    """Collect a job's sorted, distinct, non-null partition values from a setup table."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())
