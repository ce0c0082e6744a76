"""Measure data skew before it affects a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.functions.numbers import ceil_div
from dailylake.functions.ordering import nulls_last_sort_key
from dailylake.task_sizing import MAX_TASK_KEYS, aggregate_in_bounded_tasks

SALT_CHOICES = [2**power for power in range(1, 11)]


def key_profile(
    rows: DataFrame,
    key_columns: Sequence[str],
    by: str = "dt",
    max_task_keys: int = MAX_TASK_KEYS,
) -> DataFrame:
    """Profile skew in each key column by comparing the top key's row count with the median."""
    string_keys = rows.select(by, *(F.col(name).cast("string") for name in key_columns))
    return aggregate_in_bounded_tasks(
        string_keys,
        lambda df: _key_size_statistics(df, key_columns, by),
        max_task_keys,
        len(key_columns),
    )


def _key_size_statistics(
    string_keys: DataFrame, key_columns: Sequence[str], by: str
) -> DataFrame:
    key_counts = (
        string_keys.unpivot(by, list(key_columns), "key_column", "key")
        .groupBy(by, "key_column", "key")
        .agg(F.count("*").alias("size"))
    )
    # n rows yield fewer than sqrt(2n) distinct per-key counts, which bounds the median's memory use.
    stats = key_counts.groupBy(by, "key_column").agg(
        F.sum("size").alias("n_rows"),
        F.count("*").alias("n_keys"),
        F.min_by("key", F.struct(-F.col("size"), nulls_last_sort_key("key"))).alias(
            "top_key"
        ),
        F.max("size").alias("max_rows"),
        F.median("size").alias("median_rows"),
    )
    return stats.withColumns(
        {
            "top_share": F.col("max_rows") / F.col("n_rows"),
            "skew_ratio": F.col("max_rows") / F.col("median_rows"),
        }
    )


def compute_join_cardinality(
    left: DataFrame, right: DataFrame, join_key: str
) -> DataFrame:
    """Compute an inner join's output row count per key without running the join."""
    is_left = F.col("is_left")
    tagged_keys = left.select(join_key, F.lit(True).alias("is_left")).union(
        right.select(join_key, F.lit(False))
    )
    key_counts = (
        tagged_keys.filter(F.col(join_key).isNotNull())
        .groupBy(join_key)
        .agg(
            F.count_if(is_left).alias("left_rows"),
            F.count_if(~is_left).alias("right_rows"),
        )
        .withColumn("joined_rows", F.col("left_rows") * F.col("right_rows"))
    )
    total = key_counts.agg(
        F.sum(F.col("joined_rows").cast("decimal(20,0)")).cast("double")
    )
    return key_counts.withColumn(
        "joined_share", F.try_divide("joined_rows", total.scalar())
    )


def choose_salts(
    events: DataFrame, tasks: int = 200, least_limit: int = 10
) -> DataFrame:
    """Choose the smallest salt factor per date and hot category that keeps buckets within a limit.

    The row limit is the date's event count divided by ``tasks``, and at least ``least_limit``.
    The first pass tries factors up to four times the one a uniform distribution would need.
    Only categories whose IDs are still too skewed are recounted with larger factors.
    """
    n_events = F.col("n_events")
    row_limit = F.col("row_limit")
    # Drop null dates up front, or the join adds that filter to only some branches, breaking shuffle reuse.
    valid_events = events.filter(F.isnotnull("event_id") & F.isnotnull("dt"))
    distinct_events = valid_events.select("event_id", "dt", "category").distinct()
    category_counts = distinct_events.groupBy("dt", "category").agg(
        F.count("*").alias("n_events")
    )
    limits = category_counts.groupBy("dt").agg(
        F.greatest(ceil_div(F.sum(n_events), tasks), F.lit(least_limit)).alias(
            "row_limit"
        )
    )
    # Safe to broadcast: one limit per calendar day.
    hot_keys = category_counts.join(F.broadcast(limits), "dt").filter(
        n_events > row_limit
    )
    max_salt = F.lit(SALT_CHOICES[-1])
    initial_max_salt = F.least(
        4 * F.pow(2, F.ceil(F.log2(n_events / row_limit))), max_salt
    )
    first_pass = _choose_salt_factors(
        distinct_events, hot_keys, initial_max_salt.cast("int")
    )
    is_resolved = (F.col("largest_group") <= row_limit) | (F.col("salt") == max_salt)
    unresolved_keys = first_pass.filter(~is_resolved).select(*hot_keys.columns)
    return first_pass.filter(is_resolved).union(
        _choose_salt_factors(distinct_events, unresolved_keys, max_salt)
    )


def _choose_salt_factors(
    distinct_events: DataFrame, hot_keys: DataFrame, max_salt: Column
) -> DataFrame:
    """Add the smallest sufficient salt factor and its largest bucket size to ``hot_keys``.

    Falls back to ``max_salt`` if no factor meets the limit. Buckets are counted only for
    ``max_salt``; each factor divides the next, so those counts roll up to all smaller factors.
    """
    salt = F.col("salt")
    bucket = F.col("part")
    join_key = F.struct("dt", "category").alias("group")
    # Safe to broadcast: each date has fewer hot categories than there are tasks.
    hot_events = distinct_events.select("event_id", join_key).join(
        F.broadcast(hot_keys.select("*", join_key)), "group"
    )
    max_salt_bucket = F.crc32(F.col("event_id").cast("binary")) % max_salt
    salt_stats = (
        hot_events.groupBy(*hot_keys.columns, max_salt_bucket.alias("part"))
        .count()
        .withColumn("salt", F.explode(F.lit(SALT_CHOICES)))
        .filter(salt <= max_salt)
        .groupBy(*hot_keys.columns, salt, bucket % salt)
        .agg(F.sum("count").alias("size"))
        .groupBy(*hot_keys.columns, salt)
        .agg(F.max("size").alias("largest_group"))
    )
    candidates = salt_stats.filter(
        (F.col("largest_group") <= F.col("row_limit")) | (salt == max_salt)
    )
    choice = F.min(F.struct(salt, "largest_group")).alias("choice")
    return (
        candidates.groupBy(*hot_keys.columns)
        .agg(choice)
        .select(*hot_keys.columns, "choice.*")
    )


def estimate_key_counts(scan: DataFrame, key: str, one_in: int = 10) -> DataFrame:
    """Estimate row counts per key in a Parquet scan, sampling at a rate of ``1 / one_in``.

    Rows are sampled by hashing their position in the file. Unlike ``sample``, this selects the same
    rows regardless of how files are split across tasks. Duplicate rows are sampled independently.
    """
    position_hash = F.xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    sampled = scan.filter(F.pmod(position_hash, F.lit(one_in)) == 0)
    counts = sampled.groupBy(key).agg(F.count("*").alias("sample_rows"))
    return counts.withColumns(
        {
            "approx_rows": F.col("sample_rows") * one_in,
            "approx_share": F.col("sample_rows")
            / counts.agg(F.sum("sample_rows")).scalar(),
        }
    )
