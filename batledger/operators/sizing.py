"""Partition sizing for tasks that hold their data in memory."""

import math

from pyspark.sql import DataFrame, SparkSession


def compute_partition_count(
    spark: SparkSession, row_count: int, max_per_task: int, min_per_task: int
) -> int:
    """Return a partition count that caps rows per task and uses cores as `min_per_task` allows."""
    usable_cores = min(spark.sparkContext.defaultParallelism, row_count // min_per_task)
    return max(1, math.ceil(row_count / max_per_task), usable_cores)


def repartition_by_key(
    df: DataFrame, key: list[str], row_count: int, max_per_task: int
) -> DataFrame:
    """Repartition by `key`: one task per core, or more if the estimated `row_count` requires it."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(row_count / max_per_task)), *key)
