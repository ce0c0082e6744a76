"""High-cardinality aggregations use more tasks, not larger ones, as tables grow."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from dailylake.functions.dates import distinct_dates
from dailylake.operators.quality import column_profile
from dailylake.operators.redelivery import group_files_by_shared_ids
from dailylake.operators.skew import key_profile
from dailylake.plans.variants import stage_without_key
from dailylake.queries import duplicates
from dailylake.queries.quality import RAW_QUALITY_PROFILE_SQL
from dailylake.queries.skew import KEY_SKEW_PROFILE_SQL
from dailylake.schemas import EVENT_SCHEMA
from dailylake.sources.tables import load, get_table_path
from dailylake.task_sizing import aggregate_in_bounded_tasks
from tests.comparing import assert_matches_sql
from tests.lakes import count_shuffled_rows, collect_task_metrics

N_ROWS, TASK_KEYS = 24_000, 1_500


@pytest.fixture(scope="module", params=[1, 48], ids=["one row group", "many files"])
def events_dir(request, spark, tmp_path_factory):
    """Write synthetic events with mostly unique IDs and some duplicate, null or placeholder IDs."""
    data_dir = str(tmp_path_factory.mktemp("events"))
    numbers_df = spark.range(N_ROWS, numPartitions=request.param).selectExpr(
        "id", "id % 23000 AS n"
    )
    numbers_df.selectExpr(
        "CASE n % 20 WHEN 0 THEN NULL WHEN 1 THEN 'unknown' ELSE string(n) END AS event_id",
        "nullif(string(n % 7), '0') AS category",
        "CASE n % 50 WHEN 0 THEN NULL WHEN 1 THEN 0D WHEN 2 THEN -0D ELSE n / 4 END AS amount",
        "date_add(DATE '2026-06-01', int(n % 3)) AS dt",
        "concat(id div 500, '.csv') AS file_name",
    ).write.parquet(get_table_path(data_dir, "raw_events"))
    return data_dir


def assert_correct_with_bounded_tasks(
    spark, job: Callable[[DataFrame], DataFrame], reference_sql: str, data_dir: str
) -> None:
    events_df = load(spark, data_dir, "raw_events")
    tasks = collect_task_metrics(
        spark, lambda: assert_matches_sql(job(events_df), reference_sql, data_dir)
    )
    max_written = max(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in filter_buffering_tasks(tasks)
    )
    max_read = max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
    assert max(max_written, max_read) < 1.5 * TASK_KEYS


def filter_buffering_tasks(tasks: list[dict]) -> list[dict]:
    """Return the tasks that buffer rows in execution memory, excluding pass-through tasks."""
    return [task for task in tasks if task["Peak Execution Memory"]]


def test_splittable_scan_avoids_extra_shuffle_and_restores_config(spark, tmp_path):
    spark.range(N_ROWS, numPartitions=48).write.parquet(
        path := str(tmp_path / "numbers")
    )
    numbers_df = spark.read.parquet(path)
    original_conf = dict(spark.conf.getAll)

    def check_sum() -> None:
        sum_df = aggregate_in_bounded_tasks(
            numbers_df, lambda df: df.groupBy().sum(), max_task_keys=500
        )
        assert sum_df.first()[0] == sum(range(N_ROWS))

    assert count_shuffled_rows(spark, check_sum) < 500
    assert dict(spark.conf.getAll) == original_conf


def test_file_grouping_uses_bounded_tasks(spark, events_dir):
    def group_files(events_df: DataFrame) -> DataFrame:
        return group_files_by_shared_ids(events_df, max_task_keys=TASK_KEYS)

    assert_correct_with_bounded_tasks(
        spark, group_files, duplicates.REDELIVERED_FILE_GROUPS_SQL, events_dir
    )


def test_column_profiling_uses_bounded_tasks(spark, events_dir):
    def profile_columns(events_df: DataFrame) -> DataFrame:
        return column_profile(events_df, EVENT_SCHEMA.names, max_task_keys=TASK_KEYS)

    assert_correct_with_bounded_tasks(
        spark, profile_columns, RAW_QUALITY_PROFILE_SQL, events_dir
    )


def test_key_profiling_uses_bounded_tasks(spark, events_dir):
    def profile_keys(events_df: DataFrame) -> DataFrame:
        return key_profile(events_df, ["category", "event_id"], max_task_keys=TASK_KEYS)

    assert_correct_with_bounded_tasks(
        spark, profile_keys, KEY_SKEW_PROFILE_SQL, events_dir
    )


def test_whole_row_deduplication_uses_bounded_tasks(spark, lake, events_dir):
    def stage_totals(events_df: DataFrame) -> DataFrame:
        stage_without_key(
            lake, events_df, distinct_dates(events_df), max_task_keys=TASK_KEYS
        )
        return lake.staging.read()

    assert_correct_with_bounded_tasks(
        spark, stage_totals, duplicates.DEDUP_WHOLE_ROWS_TOTALS_SQL, events_dir
    )
