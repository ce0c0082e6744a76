"""Synthetic events with one hot category, for testing skew mitigation before real data needs it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PROBABILITY_RESOLUTION = 10**9


def generate_skewed_events(
    spark: SparkSession,
    rows: int = 2_000_000,
    hot_fraction: float = 0.9,
    num_cold: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Generate events with unique ids and amounts from 0 to 100; about ``hot_fraction`` are 'hot'.

    The rest are spread across categories ``cold_0``, ``cold_1``, etc. Values are hashes of the
    row number, so unlike ``rand`` they are deterministic regardless of cluster size.
    """
    if rows < 0 or num_cold < 1 or not 0 <= hot_fraction <= 1:
        raise ValueError(
            "need rows >= 0, num_cold >= 1 and hot_fraction between 0 and 1"
        )

    def hash_to_bucket(salt: str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{salt}:{seed}"), "id"), F.lit(num_buckets))

    is_hot = hash_to_bucket("hot", _PROBABILITY_RESOLUTION) < int(
        hot_fraction * _PROBABILITY_RESOLUTION
    )
    cold_category = F.concat_ws("_", F.lit("cold"), hash_to_bucket("cold", num_cold))
    return spark.range(rows).select(
        F.concat_ws("", F.lit("e"), "id").alias("event_id"),
        F.when(is_hot, "hot").otherwise(cold_category).alias("category"),
        (hash_to_bucket("cents", 10_001) / 100).alias("amount"),
    )
