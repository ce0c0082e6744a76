"""Tests that physical plans avoid unnecessary reads and shuffles."""

import re

import pytest

from dailylake.functions.dates import date_filter
from dailylake.operators import csv_checks
from dailylake.operators.aggregate import daily_totals
from dailylake.operators.redelivery import build_shared_id_edges
from dailylake.queries import all_queries
from dailylake.sources.tables import load
from dailylake.sources.uploads import build_upload_feed
from tests.lakes import MONDAY, get_physical_plan, count_shuffled_rows


def get_final_plan(spark, data_dir: str, query_name: str) -> str:
    result = all_queries()[query_name](spark, data_dir)
    result.collect()
    return get_physical_plan(result).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(("salt", "shuffles"), [(1, 2), (16, 3)])
def test_daily_totals_partially_aggregate_before_every_shuffle(
    spark, sample_dir, salt, shuffles
):
    events = load(spark, sample_dir, "raw_events").filter(date_filter([MONDAY]))
    plan = get_physical_plan(daily_totals(events, salt))
    exchange_children = re.findall(r"Exchange .*\n(.*)", plan)
    assert len(exchange_children) == shuffles and all(
        "partial_" in node for node in exchange_children
    )
    assert f"EqualTo(dt,{MONDAY})" in plan
    assert "file_name" not in plan and "landed_at" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_report",
        "raw_quality_profile",
        "row_condition_checks",
        "key_skew_profile",
        "salt_factor_search",
        "pending_dates",
        "application_summary",
    ],
)
def test_query_scans_table_once(spark, sample_dir, name):
    assert get_final_plan(spark, sample_dir, name).count("FileScan") == 1


def test_files_per_placeholder_id_are_limited_before_shuffle(spark):
    event_files = spark.range(100).selectExpr(
        "string(id % 2) AS event_id", "string(id) AS node"
    )
    plan = get_physical_plan(build_shared_id_edges(event_files, placeholder_above=20))
    assert re.search(r"WindowGroupLimit .*, 21, Partial", plan)


def test_csv_line_is_split_once_for_all_field_checks(spark, rough_dir):
    lines = build_upload_feed(load(spark, rough_dir, "event_files")).lines
    bad_lines = csv_checks.checked_lines(lines).filter("reason IS NOT NULL")
    assert get_physical_plan(bad_lines).count("split(line") == 1


def test_listing_upload_dates_prunes_csv_text_column(spark, rough_dir):
    files = build_upload_feed(load(spark, rough_dir, "event_files")).files
    assert "csv_text" not in get_physical_plan(files.select("dt").distinct())


def test_log_line_is_parsed_once(spark, rough_dir):
    assert (
        get_final_plan(spark, rough_dir, "shuffle_partition_advice").count("from_json")
        == 1
    )


def test_department_totals_do_not_shuffle_raw_rows(spark, sample_dir):
    totals = all_queries()["salted_join_totals"](spark, sample_dir)
    assert (
        count_shuffled_rows(spark, totals.collect)
        < load(spark, sample_dir, "raw_events").count() / 20
    )


def test_small_stage_graphs_avoid_python_udfs(spark, rough_dir):
    assert "MapInArrow" not in get_final_plan(spark, rough_dir, "stage_critical_path")
