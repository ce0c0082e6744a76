"""Tests for the state of the lake after successful, failed and interrupted daily batch runs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dailylake.plans import daily, variants
from dailylake.plans.outcomes import run_step
from dailylake.queries import batch, sql_parts
from dailylake.session import scoped_settings
from dailylake.sources.lake import Lake
from dailylake.sources.partitioned import PartitionedTable
from dailylake.sources.raw import read_raw_events
from dailylake.sources.uploads import land
from tests.comparing import assert_rows, fetch_rows
from tests.lakes import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    event,
    make_events_df,
    write_raw_csv,
    snapshot_mtimes,
    stop_while_replacing,
    make_totals_df,
    make_upload,
    make_uploads_df,
)
from tests.rough_tables import HEADER, write_tables

FIRST_RUN_TOTALS = [("a", 2, 3.0, MONDAY), ("b", 1, 5.0, TUESDAY)]


@pytest.fixture
def published(lake):
    write_raw_csv(lake, MONDAY, "e1,a,1", "e2,a,2", "e1,a,1")
    write_raw_csv(lake, TUESDAY, "e1,b,5")
    assert all(outcome.ok for outcome in daily.run(lake, [MONDAY, TUESDAY]))
    return lake


def test_rerun_overwrites_only_target_partition(spark, published):
    tuesday_mtimes = snapshot_mtimes(published.curated.folder(TUESDAY))
    write_raw_csv(published, MONDAY, "e3,c,4")
    with scoped_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        daily.run(published, [MONDAY], salt=4)
    assert_rows(published.published(), [("c", 1, 4.0, MONDAY), FIRST_RUN_TOTALS[1]])
    assert snapshot_mtimes(published.curated.folder(TUESDAY)) == tuesday_mtimes
    assert (
        len(list(Path(published.curated.folder(MONDAY)).glob("*.snappy.parquet"))) == 1
    )


@pytest.mark.parametrize(
    "form", ["file://{}/", "{}/env=test/_lake", "{}/gr\u00fcn+%41 #1"]
)
def test_lake_root_accepts_uris_and_special_characters(spark, tmp_path, form):
    lake = Lake(spark, form.format(tmp_path))
    land(
        lake,
        make_uploads_df(spark, make_upload(1, MONDAY, "a.csv", f"{HEADER}\ne1,a,1")),
    )
    daily.run(lake, [MONDAY])
    assert_rows(lake.published(), [("a", 1, 1.0, MONDAY)])


def test_lake_root_rejects_glob_patterns(spark):
    with pytest.raises(ValueError, match="pattern"):
        Lake(spark, "/data/lake[1]")


def test_failed_dates_keep_existing_data_and_do_not_block_other_dates(published):
    mtimes_before = snapshot_mtimes(published.curated.path)
    write_raw_csv(published, MONDAY)
    write_raw_csv(
        published, TUESDAY, "e2,7,b", name="b.csv", header="event_id,amount,category"
    )
    write_raw_csv(published, WEDNESDAY, "e1,,1")
    write_raw_csv(published, "2026-06-04", "e1,a,1", name="_hidden.csv")
    write_raw_csv(published, "2026-06-05", "e1,a,1")
    outcomes = daily.run(published, [f"2026-06-0{day}" for day in range(1, 6)])
    assert [outcome.status for outcome in outcomes] == [
        "zero rows",
        "header drift",
        "null rate",
        "no input",
        "published",
    ]
    assert outcomes[1].detail.endswith("b.csv")
    assert published.staging.read([MONDAY]).isEmpty()
    assert mtimes_before.items() <= snapshot_mtimes(published.curated.path).items()
    assert_rows(
        published.curated.read(), [*FIRST_RUN_TOTALS, ("a", 1, 1.0, "2026-06-05")]
    )


def test_crash_before_marker_write_hides_partition_until_rerun(published, monkeypatch):
    def simulate_crash(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(PartitionedTable, "mark", simulate_crash)
        daily.publish(published, [MONDAY])
    assert_rows(published.published(), FIRST_RUN_TOTALS[1:])
    assert daily.unfinished(published, [MONDAY, TUESDAY]) == [MONDAY]
    daily.run(published, [MONDAY])
    assert_rows(published.published(), FIRST_RUN_TOTALS)


def test_crash_during_overwrite_leaves_partition_unmarked(published):
    with stop_while_replacing(published, MONDAY):
        daily.publish(published, [MONDAY])
    assert daily.unfinished(published, [MONDAY, TUESDAY]) == [MONDAY]
    daily.run(published, [MONDAY])
    assert_rows(published.published(), FIRST_RUN_TOTALS)
    assert not list(Path(published.curated.path, "_unmarked").iterdir())


def test_batch_and_catchup_queries_read_all_files_and_lines(spark, tmp_path):
    file_names = ["a.csv", "b.csv._COPYING_", "c.gz", "d.bz2", "e.deflate", "f.ZSTD"]
    files = [
        (MONDAY, name, f"e{n},a,{2**n}\n\t\n") for n, name in enumerate(file_names)
    ]
    files += [(TUESDAY, name, f"e{n},a,{2**n}") for n, name in enumerate(file_names)]
    files += [
        (WEDNESDAY, "a", "e1,a,1" + ",x" * 21_000),
        ("2026-06-04", "a", "e1,a,1\n\t"),
    ]
    rows = [
        make_upload(n, *file[:2], f"{HEADER}\n{file[2]}")
        for n, file in enumerate(files)
    ]
    data_dir = write_tables(tmp_path, {"event_files": rows})
    assert_rows(batch.daily_batch(spark, data_dir), [("a", 6, 63.0, MONDAY)])
    assert_rows(
        batch.daily_batch(spark, data_dir, "2026-06-04"), [("a", 1, 1.0, "2026-06-04")]
    )
    assert_rows(
        batch.daily_batch_catchup(spark, data_dir),
        [
            (MONDAY, "null rate", None, None, None),
            (TUESDAY, "published", 1, 6, 63.0),
            (WEDNESDAY, "published", 1, 1, 1.0),
            ("2026-06-04", "null rate", None, None, None),
        ],
    )


def test_aggregate_preserves_curated_and_publish_preserves_staging(published):
    write_raw_csv(published, MONDAY, "e3,c,4")
    curated_mtimes = snapshot_mtimes(published.curated.path)
    daily.stage_raw(published, [MONDAY])
    assert snapshot_mtimes(published.curated.path) == curated_mtimes
    staging_mtimes = snapshot_mtimes(published.staging.path)
    daily.publish(published, [MONDAY, WEDNESDAY])
    assert snapshot_mtimes(published.staging.path) == staging_mtimes
    assert published.curated.marked() == [MONDAY, TUESDAY]
    monday_mtimes = snapshot_mtimes(published.curated.folder(MONDAY))
    marker_mtime = monday_mtimes.pop(Path(published.curated.folder(MONDAY), "_SUCCESS"))
    assert all(
        mtime <= marker_mtime
        for path, mtime in monday_mtimes.items()
        if path.suffix == ".parquet"
    )


def test_only_dates_with_late_arriving_rows_are_restated(spark, lake):
    on_time_events = event(MONDAY, "e1", "b", 1.0), event(
        TUESDAY, "e1", "t", 1.0, f"{TUESDAY}T23:59:59"
    )
    daily.stage(lake, make_events_df(spark, *on_time_events), [MONDAY, TUESDAY])
    tuesday_mtimes = snapshot_mtimes(lake.staging.folder(TUESDAY))
    all_events_df = make_events_df(
        spark, *on_time_events, event(MONDAY, "e1", "a", 2.0, landed=TUESDAY)
    )
    expected_changes = [(MONDAY, "a", 0, None, 1, 2.0), (MONDAY, "b", 1, 1.0, 0, None)]
    assert_rows(variants.restate_late_dates(lake, all_events_df), expected_changes)
    assert snapshot_mtimes(lake.staging.folder(TUESDAY)) == tuesday_mtimes


def test_failed_write_preserves_rows_and_marker(spark, published):
    failing_df = published.staging.read().withColumn(
        "cnt", F.raise_error("disk full").cast("long")
    )
    with pytest.raises(Exception, match="disk full"):
        published.curated.replace(failing_df, [MONDAY], balance=False)
    assert_rows(published.published(), FIRST_RUN_TOTALS)


def test_run_step_propagates_errors_unrelated_to_files(spark):
    def failing_step(_dates):
        return spark.range(1).select(F.raise_error("out of memory")).collect()

    with pytest.raises(Exception, match="out of memory"):
        run_step(failing_step, [MONDAY, TUESDAY])


def test_readers_skip_files_in_unmarked_partitions(spark, lake):
    assert lake.published().isEmpty()
    lake.curated.replace(make_totals_df(spark, *FIRST_RUN_TOTALS))
    lake.curated.mark([MONDAY, WEDNESDAY])
    # Simulate a partially written Parquet file with synthetic bytes.
    Path(lake.curated.folder(TUESDAY), "part-9.parquet").write_bytes(b"PAR1 cut short")
    assert_rows(lake.published(), FIRST_RUN_TOTALS[:1])


def test_raw_scan_fails_on_header_drift(lake):
    write_raw_csv(lake, MONDAY, "e1,1,a", header="event_id,amount,category")
    with pytest.raises(Exception, match="header"):
        read_raw_events(lake, [MONDAY]).collect()


def test_rerun_is_idempotent(spark, data_dir):
    rows = sorted(batch.rerun_idempotent(spark, data_dir).collect())
    first_run, second_run = rows[0::2], rows[1::2]
    assert [(row.run_no, row.digest) for row in second_run] == [
        (2, row.digest) for row in first_run
    ]
    assert len({row.digest for row in first_run}) == len(first_run) > 0
    expected = fetch_rows(
        data_dir,
        f"""WITH {sql_parts.DEDUPED_EVENTS}, {sql_parts.DEDUPED_TOTALS}, {sql_parts.PASSING_TOTALS}
        SELECT run_date, unnest([1, 2]), count(*), sum(cnt), sum(total) FROM passing GROUP BY 1""",
    )
    assert_rows([row[:-1] for row in rows], expected)
