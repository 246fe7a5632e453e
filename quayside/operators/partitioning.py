"""Partition sizing helpers for inputs with very few or very many partitions."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import floor, spark_partition_id

from quayside.session import setting

TASKS_PER_MERGE = 1000
WIDE_SPLIT_BYTES = 16 * 2**20

# Sorting this many full-width order lines takes about 400 MB.
MAX_ROWS_PER_SORT = 500_000

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_HUGE_METHOD_LIMIT = 8000


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark for wide rows, such as full order lines or messages.

    Sorting these rows takes about 15 times their Parquet size, so the scan split size is capped. Each task then
    holds one split or one row group, regardless of table size. Whole-stage codegen is also limited to avoid
    methods that are too large for the JVM to JIT-compile.
    """
    split_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(_SPLIT_SETTING)
    )
    with (
        setting(spark, _SPLIT_SETTING, str(min(split_bytes, WIDE_SPLIT_BYTES))),
        setting(spark, "spark.sql.codegen.hugeMethodLimit", str(_HUGE_METHOD_LIMIT)),
    ):
        yield


def spread(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than the cluster has cores, ahead of expensive parsing.

    An input that already has enough partitions is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *unique_key)
    )


def repartition_for_sort(
    df: DataFrame, total_rows: int, max_partition_rows: int, *sort_cols: str
) -> DataFrame:
    """Range-partition by ``sort_cols`` if the largest partition has too many rows to sort.

    A split can't be smaller than a row group, whose size is set by the file's writer. An input with small enough
    partitions is returned unchanged, without a shuffle. Range boundaries are estimated, so the target partition
    size is well below the limit.
    """
    if max_partition_rows <= MAX_ROWS_PER_SORT:
        return df
    return df.repartitionByRange(
        math.ceil(3 * total_rows / MAX_ROWS_PER_SORT), *sort_cols
    )


def group_by_task_batch(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by ``keys`` within each batch of ``TASKS_PER_MERGE`` tasks, as the first of two sketch merge stages.

    Each task produces one sketch per key, and a very large scan produces too many to merge in a single task.
    """
    task_group = floor(spark_partition_id() / TASKS_PER_MERGE)
    return df.withColumn("_task_group", task_group).groupBy(*keys, "_task_group")
