"""Tests for how concurrent and crashed runs affect the curated table that consumers read."""

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from dailylake import claims
from dailylake.plans import daily
from dailylake.sources import partitioned
from dailylake.sources.lake import Lake
from tests.comparing import assert_rows
from tests.lakes import MONDAY, TUESDAY, WEDNESDAY, stop_while_replacing, make_totals_df

DATES = [MONDAY, TUESDAY]


def make_run_rows(name: str) -> list[tuple]:
    return [(f"{name}{i}", 1, 1.0, day) for day in DATES for i in range(6)]


def publish(lake: Lake, name: str) -> None:
    run_lake = Lake(lake.spark.newSession(), lake.root)
    outcomes = daily.run_from_totals(
        run_lake, make_totals_df(run_lake.spark, *make_run_rows(name)), DATES
    )
    assert all(outcome.ok for outcome in outcomes)


def test_concurrent_run_waits_and_cannot_overwrite_validated_staging_data(
    lake, monkeypatch
):
    validated = threading.Event()
    conflict_detected = threading.Event()
    staged_runs = []
    original_validate = daily.validate
    original_find_conflict = claims._live_rival

    def validate_and_wait_for_conflict(run_lake, *args):
        outcomes = original_validate(run_lake, *args)
        validated.set()
        assert conflict_detected.wait(60)
        staged_runs.append(
            {row.category[:-1] for row in run_lake.staging.read().collect()}
        )
        return outcomes

    def find_and_signal_conflict(*args):
        if conflicting_lock := original_find_conflict(*args):
            conflict_detected.set()
        return conflicting_lock

    monkeypatch.setattr(daily, "validate", validate_and_wait_for_conflict)
    monkeypatch.setattr(claims, "_live_rival", find_and_signal_conflict)
    with ThreadPoolExecutor(1) as pool:
        first_run = pool.submit(publish, lake, "first")
        assert validated.wait(60)
        publish(lake, "second")
        first_run.result()
    assert staged_runs == [{"first"}, {"second"}]
    assert_rows(lake.published(), make_run_rows("second"))


def test_consumer_snapshot_is_unaffected_by_next_publish(lake):
    publish(lake, "old")
    snapshot = lake.published(copy=True)
    publish(lake, "new")
    assert_rows(snapshot, make_run_rows("old"))
    assert_rows(lake.published(), make_run_rows("new"))


def test_read_excludes_partition_partially_deleted_during_listing(
    spark, lake, monkeypatch
):
    lake.curated.replace(
        make_totals_df(spark, *make_run_rows("old")).repartition(4), balance=False
    )
    lake.curated.mark(DATES)
    original_read_folders = partitioned.read_folders

    def read_after_interrupted_overwrite(*args):
        monkeypatch.undo()
        with stop_while_replacing(lake, MONDAY):
            lake.curated.replace(make_totals_df(spark), [MONDAY], balance=False)
        return original_read_folders(*args)

    monkeypatch.setattr(partitioned, "read_folders", read_after_interrupted_overwrite)
    assert_rows(lake.published(), make_run_rows("old")[6:])


def test_partition_lock_is_mutually_exclusive_across_threads(lake):
    lock_holders, holder_counts = [], []

    def hold_lock(worker_id: int) -> None:
        with lake.claim([MONDAY, WEDNESDAY] if worker_id % 2 else [TUESDAY]):
            lock_holders.append(worker_id)
            time.sleep(0.02)
            holder_counts.append(len(lock_holders))
            lock_holders.remove(worker_id)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(hold_lock, range(8)))
    assert holder_counts == [1] * 8


def test_orphaned_lock_blocks_only_its_partitions_until_lease_expires(
    lake, monkeypatch
):
    orphaned_lock = Path(lake.path(f"_claims/{lake.totals}/{MONDAY}_{MONDAY}_killed"))
    orphaned_lock.parent.mkdir(parents=True)
    orphaned_lock.touch()
    monkeypatch.setattr(claims, "PATIENCE_SECONDS", 0)
    with lake.claim([TUESDAY]), pytest.raises(TimeoutError, match="killed"), lake.claim(
        [MONDAY]
    ):
        pass
    os.utime(orphaned_lock, (0, time.time() - claims.LEASE_SECONDS - 5))
    with lake.claim([MONDAY]):
        pass
    assert list(orphaned_lock.parent.iterdir()) == [orphaned_lock]


def test_run_fails_when_lease_is_not_renewed(lake, monkeypatch):
    monkeypatch.setattr(claims, "LEASE_SECONDS", 0)
    with pytest.raises(RuntimeError, match="lost its claim"), lake.claim([MONDAY]):
        time.sleep(0.01)
