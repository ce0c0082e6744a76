"""Counts and sums per group, with optional salting that never changes the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.functions.dates import as_run_date
from dailylake.functions.sums import partial_sum, stable_sum, finalize_partial_sums
from dailylake.operators.dedup import deduplicate_events


def salt_column(df: DataFrame, n_salts: Column | int) -> Column:
    """Return a salt in ``[0, n_salts)`` that also spreads identical rows from different partitions.

    The salt hashes the row and its partition id. Unlike a random salt it is deterministic, so a
    task retried after executor loss assigns its rows to the same buckets.
    """
    return F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), F.lit(n_salts)).cast(
        "int"
    )


def count_and_sum(
    df: DataFrame, keys: Sequence[str], value_col: str, salt: int = 1
) -> DataFrame:
    """Return the row count (``cnt``) and sum of non-null ``value_col`` values (``total``) per key.

    A ``salt`` above 1 pre-aggregates that many subgroups per key and then merges them.
    Spark already does partial aggregation before the shuffle, so benchmark before enabling it.
    """
    if salt < 1:
        raise ValueError(f"salt must be at least 1, not {salt}")
    if salt == 1:
        return df.groupBy(*keys).agg(
            F.count("*").alias("cnt"), stable_sum(value_col).alias("total")
        )
    subtotals_df = (
        df.withColumn("_subgroup", salt_column(df, salt))
        .groupBy(*keys, "_subgroup")
        .agg(F.count("*").alias("cnt"), partial_sum(value_col).alias("subtotal"))
    )
    return subtotals_df.groupBy(*keys).agg(
        F.sum("cnt").alias("cnt"), finalize_partial_sums("subtotal").alias("total")
    )


def category_totals(events: DataFrame, salt: int = 1) -> DataFrame:
    """Aggregate already deduplicated events by logical date and category."""
    totals_df = count_and_sum(events, ["dt", "category"], "amount", salt)
    return totals_df.select("category", "cnt", "total", as_run_date())


def daily_totals(events: DataFrame, salt: int = 1) -> DataFrame:
    """Deduplicate raw events and aggregate them by category, for any number of dates in one job."""
    return category_totals(deduplicate_events(events), salt)
