"""Interval overlap detection whose cost scales with the number of overlaps.

A self-join would compare every pair in a group. Instead, intervals are ranked by start, and the
starts preceding each interval's end are counted. The later intervals that it overlaps are
exactly those ranked between its own rank and that count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.operators.running import MAX_GROUP_ROWS, running
from dailylake.session import get_shuffle_partitions

_PARTNERS_PER_ROW = 10_000


def find_overlapping_pairs(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    start: str,
    end: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return each overlapping pair within a key once, as the structs ``earlier`` and ``later``.

    Intervals are half-open, [start, end), and a null end is unbounded. ``row_id`` must be unique.
    """
    is_start = F.col("_is_start")
    rank = F.col("_rank")
    non_empty = df.filter(F.col(end).isNull() | (F.col(start) < F.col(end)))
    endpoints = non_empty.withColumn(
        "_is_start", F.explode(F.lit([True, False]))
    ).select(
        *keys,
        F.col(row_id).alias("_id"),
        is_start,
        F.when(is_start, F.col(start)).otherwise(F.col(end)).alias("_at"),
        is_start.cast("long").alias("_rank"),
        F.when(is_start, F.struct(*df.drop(*keys).columns)).alias("_row"),
    )
    order_by = [F.asc_nulls_last("_at"), "_is_start", "_id"]
    ranked = running(endpoints, keys, order_by, {"_rank": F.sum}, max_group_rows)
    rank_ranges = (
        ranked.groupBy(*keys, "_id")
        .agg(
            F.any_value("_row", True).alias("earlier"),
            (F.min(rank) + 1).alias("_first"),
            F.max(rank).alias("_last"),
        )
        .filter(F.col("_first") <= F.col("_last"))
    )
    starts = ranked.filter(is_start).select(*keys, rank, F.col("_row").alias("later"))
    pairs = _explode_rank_ranges(rank_ranges).join(
        starts.hint("merge"), [*keys, "_rank"]
    )
    return pairs.select(*keys, "earlier", "later")


def _explode_rank_ranges(rank_ranges: DataFrame) -> DataFrame:
    """Emit one row per rank from ``_first`` to ``_last``, splitting long ranges across tasks."""
    chunk_size = F.lit(_PARTNERS_PER_ROW)
    chunks = rank_ranges.withColumn(
        "_from", F.explode(F.sequence("_first", "_last", chunk_size))
    )
    chunks = chunks.repartition(
        get_shuffle_partitions(rank_ranges.sparkSession), "_id", "_from"
    )
    chunk_end = F.least(F.col("_from") + chunk_size - 1, F.col("_last"))
    return chunks.withColumn("_rank", F.explode(F.sequence("_from", chunk_end)))
