"""Streams recover from a mid-batch failure without losing or duplicating rows."""

import math
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dailylake.plans import daily
from dailylake.queries import streams
from dailylake.session import create_small_dataframe
from dailylake.sources.tables import TABLE_SCHEMAS, get_table_path
from dailylake.streaming import exactly_once, feeds, journal, monitors, totals, uploads
from tests import rough_tables
from tests.comparing import assert_matches_sql, assert_rows, fetch_rows
from tests.lakes import (
    MONDAY,
    TUESDAY,
    event,
    count_shuffled_rows,
    snapshot_mtimes,
    make_upload,
)


def deliver_to_inbox(lake, table: str, rows: list[tuple]):
    """Append rows to the lake's inbox as Parquet and return the inbox as a stream."""
    inbox_path = lake.path("inbox")
    schema = TABLE_SCHEMAS[table]
    create_small_dataframe(lake.spark, rows, schema).coalesce(1).write.mode(
        "append"
    ).parquet(inbox_path)
    return feeds.read_parquet_stream(lake.spark, inbox_path, schema)


def run_with_a_crash(lake, monkeypatch, module, start_query, table: str) -> None:
    """Stream a table in two halves, crashing and restarting the query on the second.

    The crash happens after the batch is written but before Spark commits it to the checkpoint.
    """

    def follow_with_crash(lake, name, stream, handle_batch, interval):
        def handle_then_crash(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return feeds.follow(lake, name, stream, handle_then_crash, interval)

    rows = rough_tables.generate_tables()[table]
    start_query(lake, deliver_to_inbox(lake, table, rows[1::2])).awaitTermination()
    stream = deliver_to_inbox(lake, table, rows[0::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(module, "follow", follow_with_crash)
        start_query(lake, stream).awaitTermination()
    start_query(lake, stream).awaitTermination()


def assert_each_event_once(actual_rows: list[tuple], data_dir: str) -> None:
    sql = "SELECT dt, event_id, category, amount FROM raw_events WHERE event_id IS NOT NULL"
    source_rows = fetch_rows(data_dir, sql)
    assert_rows([row[:2] for row in actual_rows], {row[:2] for row in source_rows})
    assert {repr(tuple(row)) for row in actual_rows} <= {
        repr(row) for row in source_rows
    }


def test_totals_recover_from_crash(lake, monkeypatch, rough_dir):
    run_with_a_crash(lake, monkeypatch, totals, totals.keep_staged, "raw_events")
    assert_matches_sql(lake.staging.read(), streams.STREAM_DAILY_TOTALS_SQL, rough_dir)


def test_publishing_recovers_from_crash(lake, monkeypatch, rough_dir):
    run_with_a_crash(lake, monkeypatch, totals, totals.keep_published, "raw_events")
    report_df = daily.status_report(lake, totals.read_latest_statuses(lake))
    assert_matches_sql(report_df, streams.STREAM_GATED_PUBLISH_SQL, rough_dir)


def test_upload_ingestion_recovers_from_crash(lake, monkeypatch, rough_dir):
    run_with_a_crash(lake, monkeypatch, uploads, uploads.ingest_uploads, "event_files")
    assert_matches_sql(
        uploads.summarize_ingestion(lake), streams.STREAM_CSV_INGEST_SQL, rough_dir
    )


def test_arrival_monitor_recovers_from_crash(lake, monkeypatch, rough_dir):
    run_with_a_crash(
        lake, monkeypatch, monitors, monitors.monitor_arrivals, "raw_events"
    )
    hourly_df = monitors.get_hourly_arrivals_table(lake).read().drop("dt")
    assert_matches_sql(hourly_df, streams.STREAM_ARRIVAL_MONITOR_SQL, rough_dir)


def test_stage_monitor_recovers_from_crash(lake, monkeypatch, rough_dir):
    run_with_a_crash(
        lake, monkeypatch, monitors, monitors.monitor_stages, "event_log_lines"
    )
    assert_matches_sql(
        monitors.read_running_stages(lake), streams.STREAM_STAGE_SKEW_SQL, rough_dir
    )


def test_append_recovers_from_crash(lake, monkeypatch, rough_dir):
    run_with_a_crash(
        lake, monkeypatch, exactly_once, exactly_once.append_new_events, "raw_events"
    )
    assert_each_event_once(
        exactly_once.get_appended_events_table(lake).read().collect(), rough_dir
    )


def test_replayed_events_are_appended_exactly_once(spark, data_dir):
    assert_each_event_once(
        streams.stream_dedup_append(spark, data_dir).collect(), data_dir
    )


def test_appended_event_is_never_updated(lake):
    for category in ("z", "a"):
        stream = deliver_to_inbox(
            lake, "raw_events", [event(MONDAY, "e", category, 1.0)]
        )
        exactly_once.append_new_events(lake, stream).awaitTermination()
    assert_rows(
        exactly_once.get_appended_events_table(lake).read().select("category"), [("z",)]
    )


def test_failed_quality_check_preserves_published_data_and_other_partitions(lake):
    def publish_batch(*rows: tuple) -> dict[str, str]:
        totals.keep_published(
            lake, deliver_to_inbox(lake, "raw_events", list(rows))
        ).awaitTermination()
        return dict(totals.read_latest_statuses(lake).collect())

    publish_batch(event(MONDAY, "e1", "b", 1.0), event(TUESDAY, "e1", "t", 5.0))
    curated_mtimes = snapshot_mtimes(lake.curated.path)
    tuesday_mtimes = snapshot_mtimes(lake.staging.folder(TUESDAY))
    assert publish_batch(event(MONDAY, "e2", None, 2.0)) == {
        MONDAY: "null rate",
        TUESDAY: "published",
    }
    assert snapshot_mtimes(lake.curated.path) == curated_mtimes
    publish_batch(event(MONDAY, "e1", "a", 1.0), event(MONDAY, "e2", "a", 2.0))
    assert_rows(lake.published(), [("a", 2, 3.0, MONDAY), ("t", 1, 5.0, TUESDAY)])
    assert snapshot_mtimes(lake.staging.folder(TUESDAY)) == tuesday_mtimes


def test_batch_shuffle_does_not_grow_with_date_partition_size(spark, lake, monkeypatch):
    monkeypatch.setattr(journal, "MERGED_AT_ONCE", 3)

    def measure_batch_shuffle(batch_id: int) -> int:
        # Each batch adds 500 new events and changes the category of one from the previous batch.
        rows = [event(MONDAY, f"e{batch_id}-{i}", "b", 1.0) for i in range(500)]
        stream = deliver_to_inbox(
            lake, "raw_events", [*rows, event(MONDAY, f"e{batch_id - 1}-0", "a", 2.0)]
        )
        return count_shuffled_rows(
            spark, lambda: totals.keep_staged(lake, stream).awaitTermination()
        )

    shuffle_counts = [measure_batch_shuffle(batch_id) for batch_id in range(10)]
    assert max(shuffle_counts[2:]) < 1.1 * shuffle_counts[1] < 5 * 500
    assert_rows(
        lake.staging.read(), [("a", 10, 20.0, MONDAY), ("b", 4991, 4991.0, MONDAY)]
    )
    for journal_name in ("kept", "sums"):
        assert (
            len(
                list(
                    Path(feeds.get_stream_path(lake, "totals", journal_name)).glob(
                        "dt=*/*"
                    )
                )
            )
            <= 6
        )


def test_superseded_extreme_amounts_are_fully_retracted(lake):
    extreme_amounts = [1e300, math.inf, -math.inf, math.nan, None]
    first_batch = [
        event(MONDAY, str(amount), "b", amount) for amount in extreme_amounts
    ]
    first_batch += [
        event(MONDAY, "stays", "b", 1e9 + 0.25),
        event(MONDAY, "alone", "c", 1.0),
    ]
    second_batch = [
        event(MONDAY, event_id, "a", None)
        for event_id in [*map(str, extreme_amounts), "alone"]
    ]
    for rows in (first_batch, second_batch):
        totals.keep_staged(
            lake, deliver_to_inbox(lake, "raw_events", rows)
        ).awaitTermination()
    assert_rows(
        lake.staging.read(), [("a", 6, None, MONDAY), ("b", 1, 1e9 + 0.25, MONDAY)]
    )


def test_only_new_versions_of_uploads_are_parsed(lake, monkeypatch):
    monkeypatch.setattr(journal, "MERGED_AT_ONCE", 2)
    original_checked_lines = uploads.csv_checks.checked_lines
    parsed_counts = []

    def checked_lines_spy(lines, *passthrough_cols):
        parsed_counts.append(lines.count())
        return original_checked_lines(lines, *passthrough_cols)

    monkeypatch.setattr(uploads.csv_checks, "checked_lines", checked_lines_spy)
    # The malformed line is synthetic test data.
    upload_versions = [
        (2, "a", "old,a,1\nbad"),
        (3, "b", "b,a,2"),
        (4, "a", "new,a,4"),
        (1, "a", "x,a,8"),
    ]
    for upload_id, file_name, lines in upload_versions:
        rows = [
            make_upload(upload_id, MONDAY, file_name, f"{rough_tables.HEADER}\n{lines}")
        ]
        uploads.ingest_uploads(
            lake, deliver_to_inbox(lake, "event_files", rows)
        ).awaitTermination()
    assert parsed_counts == [2, 1, 1, 0]
    assert_rows(uploads.read_typed_rows(lake).select("event_id"), [("b",), ("new",)])
    assert uploads.read_quarantined_lines(lake).isEmpty()


def test_journal_append_is_idempotent_across_compactions_and_replays(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(journal, "MERGED_AT_ONCE", 2)
    schema = TABLE_SCHEMAS["raw_events"]
    # Compaction filters out all rows of batches 2 and 3, so one compaction has empty output.
    table = journal.Journal(
        spark, lake.root, schema, combine=lambda df: df.filter("amount < 2")
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        batch_df = create_small_dataframe(
            spark, [event(MONDAY, "e", "a", float(batch_id))], schema
        )
        assert table.append(batch_df, batch_id) == [MONDAY]
    assert_rows(table.read().select("amount"), [(0.0,), (1.0,), (4.0,)])
    assert table.read(before=4).count() == 2


@pytest.mark.parametrize("n_files", [None, 1, 5])
def test_replay_delivers_all_rows_in_multiple_batches(spark, lake, rough_dir, n_files):
    path = get_table_path(rough_dir, "raw_events")
    schema = TABLE_SCHEMAS["raw_events"]
    source_df = spark.read.parquet(path)
    if n_files:
        path = str(Path(lake.root, "copy"))
        source_df.repartition(n_files).write.parquet(path)
    batch_sizes = []
    stream = feeds.replay_table_as_stream(spark, path, schema)
    query = feeds.follow(
        lake, "count", stream, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    query.awaitTermination()
    assert len(batch_sizes) > 1 and sum(batch_sizes) == source_df.count()
