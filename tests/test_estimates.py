"""Tests that estimates meet their error bounds and models beat naive baselines on held-out data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dailylake.filesystem import Folder
from dailylake.operators.forecast import backtest_volumes
from dailylake.operators.skew import estimate_key_counts
from dailylake.plans import id_summaries
from dailylake.queries import estimates, skew, sql_parts
from dailylake.reports.task_cost import FEATURES, TaskCostModel, train_and_test
from dailylake.session import scoped_settings
from dailylake.sources.tables import load
from tests.comparing import assert_rows, fetch_rows
from tests.lakes import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    event,
    make_events_df,
    count_shuffled_rows,
)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = fetch_rows(data_dir, "SELECT dt, event_id FROM raw_events")
    first_day = min(day for day, _ in rows)
    ids_by_period = defaultdict(list)
    for day, event_id in rows:
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            ids_by_period[period] += [] if event_id is None else [event_id]
    results = estimates.approx_distinct_events(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in results],
        [(*key, len(ids)) for key, ids in ids_by_period.items()],
    )
    for period, start, _, estimate in results:
        exact_count = len(set(ids_by_period[period, start]))
        assert abs(estimate - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def test_approx_hot_keys_includes_all_hot_keys_and_no_cold_keys(spark, data_dir):
    key_counts, rows_per_day = Counter(), Counter()
    for day, *values in fetch_rows(
        data_dir, "SELECT dt, category, event_id FROM raw_events"
    ):
        rows_per_day[day] += 1
        column_values = zip(("category", "event_id"), values)
        key_counts.update(
            (day, column, value) for column, value in column_values if value is not None
        )
    hot_keys = {
        row[:3]: row for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in key_counts.items() if count >= 0.05 * rows_per_day[key[0]]
    } <= hot_keys.keys()
    for key, row in hot_keys.items():
        assert (
            row.n_rows == rows_per_day[row.dt] and key_counts[key] >= 0.04 * row.n_rows
        )
        assert abs(row.approx_rows - key_counts[key]) <= 0.01 * row.n_rows


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    def sort_key(amount: float) -> tuple:
        return (1, 0) if math.isnan(amount) else (0, amount)

    amounts_by_day = defaultdict(list)
    for day, amount in fetch_rows(
        data_dir, "SELECT dt, amount FROM raw_events ORDER BY amount"
    ):
        amounts_by_day[day] += [] if amount is None else [sort_key(amount)]
    results = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in results],
        [(day, len(amounts)) for day, amounts in amounts_by_day.items()],
    )
    for day, count, min_amount, *quantiles, max_amount in results:
        if not count:
            assert {min_amount, *quantiles, max_amount} == {None}
            continue
        amounts = amounts_by_day[day]
        assert (sort_key(min_amount), sort_key(max_amount)) == (amounts[0], amounts[-1])
        for value, fraction in zip(map(sort_key, quantiles), (0.5, 0.95, 0.99)):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = count / 200
            assert (
                min_rank <= max_rank
                and min_rank - 1 - tolerance
                <= fraction * count
                <= max_rank + 1 + tolerance
            )


def test_sampled_category_counts_are_within_tolerance(spark, data_dir):
    exact_counts = dict(
        fetch_rows(data_dir, "SELECT category, count(*) FROM raw_events GROUP BY 1")
    )
    results = skew.sampled_key_skew(spark, data_dir).collect()
    estimated_counts = {row.category: row.approx_rows for row in results}
    assert all(
        abs(estimated_counts.get(key, 0) - n) <= 50 + 20 * n**0.5
        for key, n in exact_counts.items()
    )
    assert all(1 <= row.sample_rows <= exact_counts[row.category] for row in results)
    assert math.isclose(sum(row.approx_share for row in results), 1)


def test_duplicates_are_sampled_independently_regardless_of_partitioning(
    spark, tmp_path
):
    path = str(tmp_path / "copies")
    spark.range(50_000, numPartitions=5).select(
        F.lit("same").alias("key")
    ).write.parquet(path)
    (estimate,) = estimate_key_counts(spark.read.parquet(path), "key").collect()
    with scoped_settings(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        assert estimate_key_counts(spark.read.parquet(path), "key").collect() == [
            estimate
        ]
    assert 45_000 < estimate.approx_rows < 55_000


def test_approx_seen_before_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    rows = fetch_rows(
        data_dir,
        """SELECT dt, event_id, count(*), dt > min(dt) OVER (PARTITION BY event_id)
        FROM raw_events WHERE event_id IS NOT NULL GROUP BY dt, event_id""",
    )
    seen_events, new_events = (
        {row[:3] for row in rows if row[3] is seen_before}
        for seen_before in (True, False)
    )
    flagged = set(estimates.approx_seen_before(spark, data_dir).collect())
    assert seen_events <= flagged <= seen_events | new_events
    new_per_day = Counter(day for day, *_ in new_events)
    for day, false_positives in Counter(
        day for day, *_ in flagged - seen_events
    ).items():
        assert day > min(new_per_day) and false_positives <= 5 + 0.01 * new_per_day[day]


def test_seen_id_lookup_uses_only_compact_fingerprints(spark, lake):
    history_df = spark.range(100_000).select(
        F.lit(MONDAY).cast("date").alias("dt"),
        F.col("id").cast("string").alias("event_id"),
    )
    id_summaries.store_fingerprints(lake, history_df, capacity=1_000_000)
    assert Folder(spark, lake.root).size_bytes() < 3 * 100_000
    incoming_df = make_events_df(
        spark, event(TUESDAY, "77", "a", 1.0), event(TUESDAY, "new", "a", 1.0)
    )

    def check_seen_ids() -> None:
        assert_rows(
            id_summaries.find_possibly_seen_ids(lake, incoming_df).drop("dt"),
            [("77", 1)],
        )

    assert 0 < count_shuffled_rows(spark, check_seen_ids) < 50


def test_seen_ids_are_still_flagged_after_capacity_doubles(spark, lake):
    monday_df, tuesday_df = (
        make_events_df(spark, event(day, day, "a", 1.0)) for day in (MONDAY, TUESDAY)
    )
    incoming_df = make_events_df(
        spark,
        *(event(WEDNESDAY, event_id, "a", 1.0) for event_id in (MONDAY, TUESDAY, "")),
    )
    with pytest.raises(FileNotFoundError, match="no fingerprints"):
        id_summaries.find_possibly_seen_ids(lake, incoming_df)
    id_summaries.store_fingerprints(lake, monday_df, capacity=1000)
    id_summaries.store_fingerprints(lake, tuesday_df, capacity=2000)
    assert_rows(
        id_summaries.find_possibly_seen_ids(lake, incoming_df).select("event_id"),
        [(MONDAY,), (TUESDAY,)],
    )
    with pytest.raises(ValueError, match="cannot hold 100000 ids"):
        id_summaries.store_fingerprints(lake, incoming_df, capacity=100_000)


def test_cost_model_beats_median_baseline_on_held_out_tasks(spark, sample_dir):
    tasks = fetch_rows(
        sample_dir,
        f"WITH {sql_parts.LOG_EVENTS_AND_TASKS} SELECT log_name, line_no, duration_ms FROM tasks",
    )
    predictions = estimates.task_duration_model(spark, sample_dir).collect()
    assert_rows(
        [row[:3] for row in predictions], [task for task in tasks if task[1] % 4 == 0]
    )
    median_ms = statistics.median(ms for _, line_no, ms in tasks if line_no % 4)
    model_error = sum(abs(row.actual_ms - row.predicted_ms) for row in predictions)
    assert model_error <= 0.6 * sum(
        abs(row.actual_ms - median_ms) for row in predictions
    )


def test_cost_model_predicts_linear_relationship_after_save_and_load(spark, tmp_path):
    size_bytes = F.col("id") * 10**6
    features = dict(zip(FEATURES, (size_bytes, F.col("id"), F.lit(0), F.lit(0))))
    tasks_df = spark.range(1, 500).withColumns(
        {**features, "duration_ms": 200 + 50 * F.col("id")}
    )
    TaskCostModel.fit(tasks_df).save(spark, str(tmp_path / "model"))
    predicted_ms = TaskCostModel.load(spark, str(tmp_path / "model")).predicted_ms()
    assert tasks_df.filter(
        F.abs(predicted_ms / F.col("duration_ms") - 1) > 0.01
    ).isEmpty()


def test_cost_model_handles_malformed_logs_and_empty_training_set(
    spark, rough_dir, tmp_path
):
    predictions = estimates.task_duration_model(spark, rough_dir).collect()
    assert predictions and all(0 <= row.predicted_ms < math.inf for row in predictions)
    held_out_df = load(spark, rough_dir, "event_log_lines").filter("line_no % 4 = 0")
    untrained_predictions_df = train_and_test(held_out_df, str(tmp_path / "model"))
    assert_rows(untrained_predictions_df, [(*row[:3], None) for row in predictions])


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir):
    volume_sql = """SELECT category, dt, count(DISTINCT event_id) FROM raw_events
        WHERE category IS NOT NULL AND event_id IS NOT NULL GROUP BY ALL"""
    volumes = {
        (category, day): n for category, day, n in fetch_rows(sample_dir, volume_sql)
    }
    ((first_day, last_day),) = fetch_rows(
        sample_dir, "SELECT min(dt), max(dt) FROM raw_events"
    )
    held_out_days = [last_day - timedelta(offset) for offset in range(7)]
    history = defaultdict(list)
    for (category, day), volume in volumes.items():
        history[category] += [] if day in held_out_days else [volume]
    eligible_categories = [
        category
        for category, observations in history.items()
        if len(observations) >= 28
    ]
    predictions = estimates.daily_volume_forecast(spark, sample_dir).collect()
    expected = [
        (day, category, volumes.get((category, day), 0))
        for day in held_out_days
        for category in eligible_categories
    ]
    assert_rows([row[:3] for row in predictions], expected)
    n_training_days = (min(held_out_days) - first_day).days
    baseline_error = sum(
        abs(row.actual_events - sum(history[row.category]) / n_training_days)
        for row in predictions
    )
    assert (
        sum(abs(row.actual_events - row.predicted_events) for row in predictions)
        <= 0.85 * baseline_error
    )

    masked_event_id = F.when(F.col("dt") < min(held_out_days), F.col("event_id"))
    masked_predictions_df = backtest_volumes(
        load(spark, sample_dir, "raw_events").withColumn("event_id", masked_event_id)
    )
    assert_rows(
        masked_predictions_df,
        [(*row[:2], 0, row.predicted_events) for row in predictions],
    )


def test_forecast_ignores_outliers_and_preserves_zero_volume_weekdays(spark):
    def get_daily_volume(day: int) -> int:
        return {9: 0, 17: 90}.get(day, 0 if day % 7 == 6 else 10 + day % 7)

    rows = [
        (day, number) for day in range(48) for number in range(get_daily_volume(day))
    ]
    events_df = spark.createDataFrame(rows, "day int, number int").select(
        F.date_add(F.lit(MONDAY), "day").alias("dt"),
        F.col("number").cast("string").alias("event_id"),
        F.explode(F.lit(["shop", None])).alias("category"),
    )
    predictions = backtest_volumes(events_df).collect()
    assert len(predictions) == 7
    assert all(
        math.isclose(row.predicted_events, row.actual_events) for row in predictions
    )
