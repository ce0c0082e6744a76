"""Write a large table with a target file size.

The compression ratio is unknown until the data is written, so the initial file count per date
is based on an estimate. The output files are then measured, and partitions that miss the target
are rewritten using their actual size.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.filesystem import MIB
from dailylake.operators.aggregate import salt_column
from dailylake.schemas import INT, build_schema
from dailylake.session import create_small_dataframe
from dailylake.sources.partitioned import PartitionedTable

_MAX_ATTEMPTS = 4


def write_sized_files(
    df: DataFrame,
    table: PartitionedTable,
    estimated_bytes: int,
    max_file_bytes: int = 256 * MIB,
    min_file_bytes: int | None = None,
) -> None:
    """Overwrite the partitions present in ``df`` with files of at most ``max_file_bytes``.

    Each partition gets at most ``ceil(size / min_file_bytes)`` files, where ``min_file_bytes``
    defaults to half the maximum. ``estimated_bytes`` is an initial estimate of the total Parquet
    size; the source size is close enough. Each file is written by a separate task.
    """
    effective_min_bytes = min_file_bytes or max_file_bytes / 2

    def estimate_file_count(n_bytes: float) -> int:
        """Target the midpoint of the size range to allow for error in either direction."""
        return max(1, math.ceil(n_bytes / ((effective_min_bytes + max_file_bytes) / 2)))

    row_counts = dict(df.groupBy(table.column).count().collect())
    bytes_per_row = estimated_bytes / max(1, sum(row_counts.values()))
    pending = {
        partition: estimate_file_count(count * bytes_per_row)
        for partition, count in row_counts.items()
    }
    for _ in range(_MAX_ATTEMPTS):
        if not pending:
            return
        table.replace(
            _repartition_by_file_count(df, table.column, pending), balance=False
        )
        file_stats = file_statistics(
            table, [str(partition) for partition in pending]
        ).collect()
        pending = {}
        for partition, n_files, n_bytes, largest_file_bytes in file_stats:
            if largest_file_bytes > max_file_bytes:
                pending[partition] = estimate_file_count(largest_file_bytes * n_files)
            elif n_files > math.ceil(n_bytes / effective_min_bytes):
                pending[partition] = estimate_file_count(n_bytes)
    if pending:
        failed_partitions = ", ".join(sorted(str(partition) for partition in pending))
        raise ValueError(
            f"cannot write {failed_partitions} in files of about {max_file_bytes} bytes"
        )


def file_statistics(
    table: PartitionedTable, partitions: list[str] | None = None
) -> DataFrame:
    """Return the data file count, total size and maximum file size for each partition."""
    return (
        table.file_sizes(partitions)
        .groupBy(table.column)
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("n_bytes"),
            F.max("size_bytes").alias("max_file_bytes"),
        )
    )


def _repartition_by_file_count(
    df: DataFrame, partition_column: str, file_counts: dict
) -> DataFrame:
    task_offsets = accumulate(file_counts.values(), initial=0)
    schema = build_schema(
        df.select(partition_column).schema, _files=INT, _first_task=INT
    )
    # Safe to broadcast: one row per output partition.
    plan = create_small_dataframe(
        df.sparkSession,
        list(zip(file_counts, file_counts.values(), task_offsets)),
        schema,
    )
    assigned = df.filter(F.col(partition_column).isin(list(file_counts))).join(
        F.broadcast(plan), partition_column
    )
    assigned = assigned.withColumn(
        "_task", F.col("_first_task") + salt_column(df, F.col("_files"))
    )
    return assigned.repartitionById(sum(file_counts.values()), "_task").select(
        *df.columns
    )
