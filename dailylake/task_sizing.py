"""Task sizing for high-cardinality aggregations, which have about as many keys as rows.

Spark sizes tasks by compressed bytes, both when scanning files and when coalescing shuffle
partitions. An event that compresses to 10 bytes takes about 200 in an aggregation's hash table,
so a default-sized task needs gigabytes. This module derives the task count from the row count.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.scratch import materialize
from dailylake.session import scoped_settings, get_task_slots

MAX_TASK_KEYS = 1_000_000
# Byte-based file splits are never quite even. Skew up to this factor is not worth a shuffle.
_SCAN_TOLERANCE = 4


def aggregate_in_bounded_tasks(
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    max_task_keys: int = MAX_TASK_KEYS,
    keys_per_row: int = 1,
) -> DataFrame:
    """Compute ``aggregate(df)`` using tasks that each hold about ``max_task_keys`` keys.

    ``df`` should be a scan of only the required columns. It is counted first, which for Parquet
    reads only the columns used in filters. If it is too large for one task, the result is eagerly
    materialized to scratch space, because the task-sizing settings are scoped to this call.
    """
    spark = df.sparkSession
    min_tasks = math.ceil(df.count() * keys_per_row / max_task_keys)
    if min_tasks <= 1:
        return aggregate(df)
    n_tasks = max(min_tasks, get_task_slots(spark))
    with scoped_settings(spark, _build_parallelism_settings(n_tasks)):
        if _get_max_partition_rows(df) * keys_per_row > _SCAN_TOLERANCE * max_task_keys:
            # Row groups and gzip files are not splittable, so repartition their rows instead.
            df = df.repartition(
                n_tasks, F.xxhash64(*df.columns, F.spark_partition_id())
            )
        return materialize(aggregate(df))


def _build_parallelism_settings(n_tasks: int) -> dict[str, str]:
    return {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.shuffle.partitions": str(n_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def _get_max_partition_rows(df: DataFrame) -> int:
    partition_counts = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_counts.agg(F.max("count")).first()[0]
