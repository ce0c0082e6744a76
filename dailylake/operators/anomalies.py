"""Anomaly detection against historical baselines, for issues that the data quality gate misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.dates import build_date_spine
from dailylake.functions.sums import stable_sum
from dailylake.operators.dedup import deduplicate_events
from dailylake.operators.joins import lookup_join

_BASELINE_DAYS = 7


def volume_flags(events: DataFrame, factor: float = 2) -> DataFrame:
    """Flag days whose distinct event count is over ``factor`` times above or below the baseline.

    The baseline is the median of the seven preceding calendar days, including days with no events.
    """
    counts_df = events.groupBy("dt").agg(F.count_distinct("event_id").alias("n_events"))
    daily_df = (
        build_date_spine(events, "dt")
        .join(counts_df, "dt", "left")
        .fillna({"n_events": 0})
    )
    lag = F.col("lag")
    volume = F.col("n_events")
    baseline = F.col("baseline")
    lagged_df = daily_df.withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(_BASELINE_DAYS)))
    )
    prior_volumes = F.sort_array(F.collect_list(F.when(lag > 0, volume)))
    median = F.when(
        F.size(prior_volumes) == _BASELINE_DAYS, prior_volumes[_BASELINE_DAYS // 2]
    )
    with_baseline_df = lagged_df.groupBy(F.date_add("dt", lag).alias("dt")).agg(
        F.max(F.when(lag == 0, volume)).alias("n_events"), median.alias("baseline")
    )
    flag = (
        F.when(baseline.isNull(), "no baseline")
        .when(volume * factor < baseline, "low")
        .when(volume > baseline * factor, "high")
        .otherwise("normal")
    )
    return with_baseline_df.filter(volume.isNotNull()).withColumn("flag", flag)


def find_amount_outliers(
    events: DataFrame, history: DataFrame, factor: float = 20
) -> DataFrame:
    """Return events whose amount exceeds ``factor`` times their category's mean in ``history``."""
    totals_df = (
        history.filter(F.col("category").isNotNull() & F.col("total").isNotNull())
        .groupBy("category")
        .agg(stable_sum("total").alias("total"), F.sum("cnt").alias("cnt"))
    )
    means_df = totals_df.filter((F.col("total") > 0) & (F.col("cnt") > 0)).select(
        "category", F.try_divide("total", "cnt").alias("published_mean")
    )
    joined_df = lookup_join(
        deduplicate_events(events), means_df, ["category"], like=events
    )
    outliers_df = joined_df.filter(F.col("amount") > factor * F.col("published_mean"))
    return outliers_df.select("dt", "event_id", "category", "amount", "published_mean")
