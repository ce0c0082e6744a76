"""Running sums, minima and maxima within groups of any size.

A window function sorts an entire group in one task. When a group is too large for that, the
rows are range-partitioned, each partition is aggregated, and each partition's running aggregate
is seeded with the combined result of the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailylake.scratch import materialize
from dailylake.session import get_shuffle_partitions

MAX_GROUP_ROWS = 100_000

# Maps a column name to an aggregate that can merge its own partial results: F.sum, F.min or F.max.
Aggregates = Mapping[str, Callable[[str], Column]]


def has_large_group(df: DataFrame, keys: Sequence[str], max_group_rows: int) -> bool:
    """Return whether any group exceeds the per-task limit of ``max_group_rows`` rows."""
    max_count = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return (max_count or 0) > max_group_rows


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Aggregates,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its inclusive running aggregate per key.

    ``order_by`` should be unique within each key; otherwise the order of ties is nondeterministic.
    """
    if not has_large_group(df, keys, max_group_rows):
        return _add_running_aggregates(df, keys, order_by, aggregates)
    repartitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the partition IDs to keep them stable.
    sliced = materialize(repartitioned.withColumn("_slice", F.spark_partition_id()))
    subtotals = sliced.groupBy(*keys, "_slice").agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
    )
    # Prepend a seed row to each partition with the aggregate of all preceding partitions.
    seed_rows = _add_running_aggregates(
        subtotals, keys, ["_slice"], aggregates, last_row=-1
    )
    seeded = sliced.withColumn("_is_row", F.lit(True)).unionByName(
        seed_rows.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
    )
    accumulated = _add_running_aggregates(
        seeded, [*keys, "_slice"], ["_is_row", *order_by], aggregates
    )
    return accumulated.filter("_is_row").drop("_is_row", "_slice")


def _add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Aggregates,
    last_row: int = Window.currentRow,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, last_row)
    return df.withColumns(
        {
            name: aggregate(name).over(running_window)
            for name, aggregate in aggregates.items()
        }
    )
