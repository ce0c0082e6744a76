"""Approximate aggregations using compact sketches that can be stored and merged."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.functions.dates import week_start

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def build_id_sketches(events: DataFrame) -> DataFrame:
    """Return the non-null ID count and a HyperLogLog sketch of the IDs for each date."""
    # Hash IDs first because the sketch ignores empty strings, which are valid IDs.
    id_hash = F.when(F.col("event_id").isNotNull(), F.xxhash64("event_id"))
    return events.groupBy("dt").agg(
        F.count("event_id").alias("n_rows"),
        F.hll_sketch_agg(id_hash, _HLL_REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_ids_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct ID counts using only the daily sketches."""
    period_starts = {
        "day": F.col("dt"),
        "week": week_start("dt"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(period).alias("period"), start.alias("start"))
        for period, start in period_starts.items()
    ]
    merged = (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("period", "start")
        .agg(
            F.coalesce("start", F.min("dt")).alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_events"),
        )
    )
    return merged.drop("start")


def find_frequent_values(
    df: DataFrame,
    key_columns: Sequence[str],
    min_support: float = 0.05,
    max_error: float = 0.01,
) -> DataFrame:
    """Find all values with a relative frequency of at least ``min_support`` per date and key column.

    Values below ``min_support - max_error`` are never reported. As a fraction of the date's rows,
    count error is at most ``max_error``; a frequent-items sketch with m counters bounds it by 3.5 / m.
    """
    n_counters = math.ceil(3.5 / (max_error / 2))
    top_k = math.ceil(1 / (min_support - max_error))
    sketches = [
        F.struct(
            F.lit(name).alias("key_column"),
            F.expr(f"approx_top_k(string(`{name}`), {top_k}, {n_counters})").alias(
                "top"
            ),
        )
        for name in key_columns
    ]
    top_values = (
        df.groupBy("dt")
        .agg(F.count("*").alias("n_rows"), F.array(*sketches).alias("sketches"))
        .select("dt", "n_rows", F.inline("sketches"))
        .select(
            "dt",
            "key_column",
            "n_rows",
            F.inline("top").alias("key_value", "approx_rows"),
        )
    )
    is_frequent = F.col("approx_rows") >= (min_support - max_error / 2) * F.col(
        "n_rows"
    )
    frequent_values = top_values.filter(F.col("key_value").isNotNull() & is_frequent)
    return frequent_values.select(
        "dt", "key_column", "key_value", "n_rows", "approx_rows"
    )


def amount_distribution(
    events: DataFrame, percents: Sequence[int] = (50, 95, 99), rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max and the approximate quantiles of amounts per date."""
    amount = F.col("amount")
    fractions = {f"p{percent}": percent / 100 for percent in percents}
    # The sketch cannot order NaN, so substitute infinity and use exact counts to find NaN quantiles.
    estimates = F.percentile_approx(
        F.nanvl(amount, F.lit(math.inf)),
        list(fractions.values()),
        math.ceil(1 / rank_error),
    )
    non_nan_amount = F.when(~F.isnan(amount), amount)

    def estimate_quantile(index: int, fraction: float) -> Column:
        is_nan_quantile = F.count(amount) * fraction > F.count(non_nan_amount)
        return F.when(is_nan_quantile, math.nan).otherwise(
            F.least(estimates[index], F.max(non_nan_amount))
        )

    return events.groupBy("dt").agg(
        F.count(amount).alias("n_amounts"),
        F.min(amount).alias("min_amount"),
        *(
            estimate_quantile(index, fractions[name]).alias(name)
            for index, name in enumerate(fractions)
        ),
        F.max(amount).alias("max_amount"),
    )


def required_fingerprint_bits(capacity: int, false_positive_rate: float = 0.001) -> int:
    """Return the fingerprint bit width needed for ``capacity`` IDs at ``false_positive_rate``."""
    return min(63, math.ceil(math.log2(max(capacity, 1) / false_positive_rate)))


def build_id_fingerprints(events: DataFrame, bits: int) -> DataFrame:
    """Return the distinct ID fingerprints (truncated hashes) for each date."""
    events_with_id = events.filter(F.col("event_id").isNotNull())
    return events_with_id.select("dt", _fingerprint(bits)).distinct()


def find_candidate_duplicates(
    events: DataFrame, fingerprints: DataFrame, bits: int
) -> DataFrame:
    """Return each date's IDs whose fingerprint appears on an earlier date, with their ``n_rows``.

    There are no false negatives. Both sides are reduced to at most one row per key and date
    before the join, so a hot ID does not cause skew.
    """
    first_seen = fingerprints.groupBy("fingerprint").agg(F.min("dt").alias("first_dt"))
    id_counts = (
        events.filter(F.col("event_id").isNotNull())
        .groupBy("dt", "event_id")
        .agg(F.count("*").alias("n_rows"))
    )
    # Force a sort-merge join: their compact on-disk size would make Spark broadcast too many fingerprints.
    matched = id_counts.select("*", _fingerprint(bits)).join(
        first_seen.hint("merge"), "fingerprint"
    )
    return matched.filter(F.col("first_dt") < F.col("dt")).select(*id_counts.columns)


def _fingerprint(bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("event_id"), 64 - bits).alias("fingerprint")
