"""Approximate queries with stated error bounds, and models evaluated on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from dailylake.operators import forecast, sketches
from dailylake.plans import id_summaries
from dailylake.reports import task_cost
from dailylake.scratch import new_scratch_path
from dailylake.sources.lake import Lake
from dailylake.sources.tables import load


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ids per day, per week and overall by merging stored daily sketches.

    Daily distinct counts are not additive, as an id may appear on several days, but sketches are
    mergeable. Each sketch takes at most 16 KiB and has a relative error of about 1%.
    """
    lake = Lake.temporary(spark)
    id_summaries.store_sketches(lake, load(spark, data_dir, "raw_events"))
    return id_summaries.estimate_distinct_ids(lake)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories and ids that account for at least 5% of a date's rows.

    Uses a fixed-size sketch per date instead of counting every id. No value under 4% is reported,
    and the count error is at most 1% of the date's rows.
    """
    return sketches.find_frequent_values(
        load(spark, data_dir, "raw_events"), ["category", "event_id"]
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate quantiles of the amounts for each date.

    A 100x jump in the median indicates a unit change. The quantiles are observed amounts with a
    rank error of at most about 0.1%, computed without a full sort.
    """
    return sketches.amount_distribution(load(spark, data_dir, "raw_events"))


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that may have appeared on an earlier date, using stored fingerprints.

    The history takes two to three bytes per id. There are no false negatives, and the false
    positive rate is about 0.1%.
    """
    lake = Lake.temporary(spark)
    events = load(spark, data_dir, "raw_events")
    id_summaries.store_fingerprints(lake, events, capacity=events.count())
    return id_summaries.find_possibly_seen_ids(lake, events)


def task_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the task cost model and return predicted and actual durations for held-out tasks.

    The model predicts duration from bytes and records read, so it can estimate the runtime of a
    hot key's task. Tasks on every fourth log line are held out.
    """
    lines = load(spark, data_dir, "event_log_lines")
    return task_cost.train_and_test(lines, new_scratch_path(spark, "task-cost-model"))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual volume of each eligible category for the last week.

    The backtest trains only on earlier days, which shows how reliable expected counts would be in
    a quality gate. A category is eligible if it has events on at least 28 of those days.
    """
    return forecast.backtest_volumes(load(spark, data_dir, "raw_events"))
