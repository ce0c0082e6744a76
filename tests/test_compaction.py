"""Tests that compaction preserves rows and success markers across crashes and interleaved writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dailylake.operators.compare import fingerprints
from dailylake.plans import daily
from dailylake.plans.compaction import compact
from dailylake.sources.partitioned import PartitionedTable
from tests.comparing import assert_rows
from tests.lakes import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    snapshot_mtimes,
    stop_while_replacing,
    make_totals_df,
)

ROWS = [
    (category, 1, None, day)
    for day in (MONDAY, TUESDAY)
    for category in (None, "a", "a", "b", "c")
]


@pytest.fixture
def scattered(spark, lake):
    """Return a lake with two multi-file date partitions; only the first has a success marker."""
    lake.curated.replace(
        make_totals_df(spark, *ROWS).coalesce(1).repartition(10), balance=False
    )
    lake.curated.mark([MONDAY])
    return lake


def test_compaction_merges_splits_or_keeps_files_and_is_idempotent(spark, lake):
    def write_partition(day: str, n_rows: int, n_files: int) -> None:
        df = spark.range(n_rows, numPartitions=n_files)
        columns = F.md5(F.col("id").cast("string")), "id", F.lit(0.5), F.lit(day)
        lake.curated.replace(
            df.select(*columns).toDF(*lake.curated.schema.names), balance=False
        )

    write_partition(MONDAY, 9000, 12)
    write_partition(TUESDAY, 12_000, 1)
    write_partition(WEDNESDAY, 10, 1)
    lake.curated.mark([MONDAY, WEDNESDAY, "2026-06-09"])
    fingerprints_before = fingerprints(lake.curated.read()).collect()
    wednesday_mtimes = snapshot_mtimes(lake.curated.folder(WEDNESDAY))

    merged, split, unchanged = compact(lake, 100_000, 200_000)
    assert (merged.action, merged.files_before, merged.marked) == ("merge", 12, True)
    assert (split.action, split.files_before, split.marked) == ("split", 1, False)
    assert unchanged == (WEDNESDAY, "keep", 1, 1, True)
    assert 1 < merged.files_after <= 4 and split.files_after > 1
    assert_rows(fingerprints(lake.curated.read()), fingerprints_before)
    assert lake.curated.marked() == [MONDAY, WEDNESDAY, "2026-06-09"]
    assert snapshot_mtimes(lake.curated.folder(WEDNESDAY)) == wednesday_mtimes
    assert lake.drafts() == []

    compacted_mtimes = snapshot_mtimes(lake.curated.path)
    assert {result.action for result in compact(lake, 100_000, 200_000)} == {"keep"}
    assert snapshot_mtimes(lake.curated.path) == compacted_mtimes


def test_rerun_recovers_from_crash_during_partition_overwrite(scattered):
    with stop_while_replacing(scattered, MONDAY):
        compact(scattered)
    assert scattered.curated.marked() == []
    assert [result.files_after for result in compact(scattered)] == [1, 1]
    assert_rows(scattered.curated.read(), ROWS)
    assert scattered.curated.marked() == [MONDAY]


@pytest.mark.parametrize("of_table", ["_drafts", "curated"])
def test_rerun_recovers_from_crash_before_marker_write(
    scattered, monkeypatch, of_table
):
    original_mark = PartitionedTable.mark

    def mark_or_crash(table, values):
        if of_table in Path(table.path).parts:
            raise SystemExit
        original_mark(table, values)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(PartitionedTable, "mark", mark_or_crash)
        compact(scattered)
    assert [result.files_after for result in compact(scattered)] == [1, 1]
    assert_rows(scattered.curated.read(), ROWS)
    assert scattered.curated.marked() == [MONDAY]


def test_rerun_preserves_data_published_after_crash(spark, scattered):
    with stop_while_replacing(scattered, TUESDAY):
        compact(scattered)
    new_row = "newer", 1, 1.0, MONDAY
    daily.run_from_totals(scattered, make_totals_df(spark, new_row), [MONDAY])
    compact(scattered)
    assert_rows(scattered.curated.read(), [new_row, *ROWS[5:]])
    assert scattered.curated.marked() == [MONDAY]
