"""Tests for upserts into the current events table, which holds one row per event ID."""

import random
from datetime import date, datetime

import pytest

from dailylake.plans import upsert
from dailylake.queries.batch import EVENT_UPSERT_SQL
from dailylake.session import scoped_settings
from dailylake.sources.versioned import VersionedTable
from tests import rough_tables
from tests.comparing import assert_matches_sql, assert_rows
from tests.lakes import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    event,
    make_events_df,
    count_shuffled_rows,
)


def test_upserts_are_idempotent_and_independent_of_batching_and_order(
    spark, lake, rough_dir
):
    rows = rough_tables.generate_tables()["raw_events"]
    random.Random(3).shuffle(rows)
    for offset in (2, 0, 1, 0):
        upsert.upsert_events(lake, make_events_df(spark, *rows[offset::3]))
    assert_matches_sql(
        upsert.current_events_table(lake).read(), EVENT_UPSERT_SQL, rough_dir
    )


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    initial_df = make_events_df(
        spark, event(MONDAY, "moves", "a", 1.0), event(TUESDAY, "stays", "a", 1.0)
    )
    upsert.upsert_events(lake, initial_df)
    upsert.upsert_events(
        lake, make_events_df(spark, event(WEDNESDAY, "moves", "b", 2.0))
    )
    table = upsert.current_events_table(lake)
    assert_rows(
        table.read().select("event_id", "category"), [("moves", "b"), ("stays", "a")]
    )
    assert [path.split("/")[-2] for path in table.superseded()] == [f"dt={MONDAY}"]


def test_interrupted_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, lake, monkeypatch
):
    def abort_commit(*_):
        raise SystemExit

    table = upsert.current_events_table(lake)
    upsert.upsert_events(lake, make_events_df(spark, event(MONDAY, "e", "a", 1.0)))
    correction_df = make_events_df(spark, event(TUESDAY, "e", "b", None))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(VersionedTable, "commit", abort_commit)
        upsert.upsert_events(lake, correction_df)
    assert_rows(table.read().select("category"), [("a",)])
    upsert.upsert_events(lake, correction_df)
    expected_row = (
        "e",
        "b",
        None,
        date(2026, 6, 2),
        datetime(2026, 6, 2),
        datetime(2026, 6, 1),
    )
    assert_rows(table.read(), [expected_row])


def test_concurrent_upserts_preserve_both_writes(spark, lake, monkeypatch):
    def upsert_event(event_id: str) -> None:
        upsert.upsert_events(
            lake, make_events_df(spark, event(MONDAY, event_id, "a", 1.0))
        )

    def commit_after_concurrent_upsert(table, version):
        monkeypatch.undo()
        upsert_event("fast")
        return table.commit(version)

    upsert_event("old")
    snapshot_df = upsert.current_events_table(lake).read().select("event_id")
    monkeypatch.setattr(VersionedTable, "commit", commit_after_concurrent_upsert)
    upsert_event("slow")
    current_df = upsert.current_events_table(lake).read().select("event_id")
    assert_rows(current_df, [("old",), ("fast",), ("slow",)])
    assert_rows(snapshot_df, [("old",)])


@pytest.mark.parametrize("max_hashed_keys", [1000, 0], ids=["hashed", "sorted"])
def test_upsert_does_not_shuffle_existing_rows(
    spark, lake, monkeypatch, max_hashed_keys
):
    monkeypatch.setattr("dailylake.sources.buckets._MAX_HASHED_KEYS", max_hashed_keys)
    existing_rows = [event(MONDAY, f"e{i}", "a", 1.0) for i in range(5000)]
    upsert.upsert_events(lake, make_events_df(spark, *existing_rows))
    updates_df = make_events_df(
        spark, event(TUESDAY, "e7", "b", 2.0), event(MONDAY, "new", "b", 2.0)
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        assert (
            0
            < count_shuffled_rows(spark, lambda: upsert.upsert_events(lake, updates_df))
            < 50
        )
    counts_df = upsert.current_events_table(lake).read().groupBy("category").count()
    assert_rows(counts_df, [("a", 4999), ("b", 2)])
    assert spark.catalog.listTables() == []
