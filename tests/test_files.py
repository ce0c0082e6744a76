"""Tests for landing, reading, converting and sizing files."""

import bz2
import gzip
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from dailylake.operators import csv_checks
from dailylake.plans import csv_export, csv_ingest, daily, file_sizing
from dailylake.plans.outcomes import get_passing_dates
from dailylake.plans.variants import stage_cleansed
from dailylake.queries.files import sized_partition_write
from dailylake.schemas import DATED_EVENT_SCHEMA
from dailylake.session import scoped_settings
from dailylake.sources import raw
from dailylake.sources.tables import load
from dailylake.sources.uploads import land, build_upload_feed
from tests.comparing import assert_rows, fetch_rows
from tests.lakes import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    event,
    make_events_df,
    write_raw_csv,
    make_upload,
    make_uploads_df,
)
from tests.rough_tables import BOM, HEADER


def test_land_writes_latest_upload_and_preserves_other_files(spark, lake):
    write_raw_csv(lake, MONDAY, "e1,a,1", name="other.csv")
    write_raw_csv(lake, MONDAY, "e1,old,1", name="a b.csv")
    text = f"{BOM}{HEADER}\r\ne1,x,1"
    versions = [
        make_upload(2, MONDAY, "a b.csv", text),
        make_upload(1, MONDAY, "a b.csv", "replaced"),
    ]
    for _ in range(2):
        land(
            lake,
            make_uploads_df(spark, *versions, make_upload(3, MONDAY, "_SUCCESS", "")),
        )
    assert {
        path.name: path.read_bytes() for path in Path(lake.raw_folder(MONDAY)).iterdir()
    } == {
        "a b.csv": text.encode(),
        "_SUCCESS": b"",
        "other.csv": f"{HEADER}\ne1,a,1\n".encode(),
    }


def test_land_rejects_path_traversal(spark, lake):
    with pytest.raises(Exception, match="not a file name"):
        land(
            lake,
            make_uploads_df(spark, make_upload(1, MONDAY, "../escaped.csv", HEADER)),
        )
    assert not Path(lake.root).exists()


def test_landed_files_match_uploads_with_small_input_splits(spark, lake, rough_dir):
    uploads = load(spark, rough_dir, "event_files")
    land(lake, uploads)
    files, lines = build_upload_feed(uploads)
    valid_dates = get_passing_dates(daily.check_input(lake, raw.list_raw_dates(lake)))
    parsed_df = csv_checks.checked_lines(lines).filter(F.col("dt").isin(valid_dates))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        landed_feed = raw.read_raw_feed(lake, raw.list_raw_dates(lake))
        assert_rows(landed_feed.files, files.collect())
        assert_rows(landed_feed.lines, lines.collect())
        assert_rows(
            raw.read_raw_events(lake, valid_dates),
            parsed_df.select(*DATED_EVENT_SCHEMA.names).collect(),
        )


def test_large_upload_is_split_across_tasks_and_preserves_line_numbers(spark):
    text = "\r\n".join(
        ["", HEADER, *(f"line {line_no}" for line_no in range(3, 45_001))]
    )
    feed = build_upload_feed(
        make_uploads_df(spark, make_upload(1, MONDAY, "a", text)), long_file_bytes=1000
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lines = feed.lines.select("line_no", "line", F.spark_partition_id()).collect()
    assert_rows(
        [row[:2] for row in lines], [(n, f"line {n}") for n in range(3, 45_001)]
    )
    assert len({partition_id for *_, partition_id in lines}) > 1


def test_missing_raw_partition_reads_as_empty(lake):
    assert raw.read_raw_events(lake, [MONDAY]).isEmpty()
    assert all(df.isEmpty() for df in raw.read_raw_feed(lake, [MONDAY]))


def test_only_underscore_and_dot_prefixed_files_are_ignored(lake):
    names = [
        "at 10:30.csv",
        "no extension",
        "{a,b}*.csv",
        "_metadata",
        "_a=b.csv",
        ".a=b",
    ]
    for i, name in enumerate(names):
        write_raw_csv(lake, MONDAY, f"e{i},a,{2**i}", name=name)
    daily.run(lake, [MONDAY])
    assert_rows(lake.published(), [("a", 3, 7.0, MONDAY)])


@pytest.mark.parametrize(
    ("subfolder", "status"),
    [
        ("old", "nested folder"),
        ("hour=1", "nested folder"),
        ("_temporary", "published"),
    ],
)
def test_non_hidden_subdirectory_fails_only_its_partition(lake, subfolder, status):
    write_raw_csv(lake, MONDAY, "e1,a,1")
    write_raw_csv(lake, f"{MONDAY}/{subfolder}", "e2,a,2")
    write_raw_csv(lake, TUESDAY, "e1,a,1")
    outcomes = daily.run(lake, [MONDAY, TUESDAY])
    assert [outcome.status for outcome in outcomes] == [status, "published"]
    assert_rows(
        lake.published(), [("a", 1, 1.0, day) for day in get_passing_dates(outcomes)]
    )


@pytest.mark.parametrize(
    "kept_bytes", [5, 200_000], ids=["in the header", "further down"]
)
def test_corrupt_file_fails_only_its_partition(lake, kept_bytes):
    for day in (MONDAY, TUESDAY, WEDNESDAY):
        write_raw_csv(lake, day, "e1,a,1")
    text = "\n".join([HEADER, *(f"e{i},a,1" for i in range(200_000))])
    # Simulate a truncated gzip file.
    truncated = gzip.compress(text.encode())[:kept_bytes]
    Path(lake.raw_folder(TUESDAY), "b.csv.gz").write_bytes(truncated)
    outcomes = daily.run(lake, [MONDAY, TUESDAY, WEDNESDAY])
    assert [outcome.status for outcome in outcomes] == [
        "published",
        "unreadable",
        "published",
    ]
    assert "b.csv.gz" in outcomes[1].detail
    assert lake.curated.partitions() == [MONDAY, WEDNESDAY]


def test_upload_can_overwrite_file_written_by_spark(spark, lake):
    csv_export.export(lake, make_events_df(spark, event(MONDAY, "e1", "a", 1.0)))
    (part_file,) = Path(lake.raw_folder(MONDAY)).glob("part-*")
    land(
        lake,
        make_uploads_df(
            spark, make_upload(1, MONDAY, part_file.name, f"{HEADER}\ne1,b,2.0\n")
        ),
    )
    daily.run(lake, [MONDAY])
    assert_rows(lake.published(), [("b", 1, 2.0, MONDAY)])


def test_headers_are_case_insensitive_in_case_sensitive_session(spark, lake):
    write_raw_csv(lake, MONDAY, "e1,a,1", header=HEADER.upper())
    with scoped_settings(spark, {"spark.sql.caseSensitive": "true"}):
        assert daily.run(lake, [MONDAY])[0].ok


def test_reads_compressed_raw_files(lake):
    write_raw_csv(lake, MONDAY, "e1,a,1")
    compressed = gzip.compress(f"{HEADER}\ne2,a,2\n".encode())
    Path(lake.raw_folder(MONDAY), "b.csv.gz").write_bytes(compressed)
    daily.run(lake, [MONDAY])
    assert_rows(lake.published(), [("a", 2, 3.0, MONDAY)])


def test_codec_is_detected_from_magic_bytes_not_extension(lake):
    write_raw_csv(lake, MONDAY, "plain,a,1")
    codecs = {"b.csv": gzip, "c.gz": bz2, "d.zstd": zstandard, "e": zlib}
    for name, codec in codecs.items():
        frames = (
            codec.compress(chunk.encode())
            for chunk in (f"{BOM}{HEADER}\r", f"\n{name},a,1")
        )
        Path(lake.raw_folder(MONDAY), name).write_bytes(b"".join(frames))
    ids = raw.read_raw_events(lake, [MONDAY]).select("event_id")
    assert_rows(ids, [(name,) for name in ["plain", *codecs]])


def test_corrected_uploads_clear_quarantine(spark, lake):
    # The malformed line and header are synthetic.
    malformed = make_upload(
        1, MONDAY, "a", f"{HEADER}\ne1,a,1\n\ne2,a,n/a\n"
    ), make_upload(2, MONDAY, "b", "id")
    csv_ingest.separate(lake, build_upload_feed(make_uploads_df(spark, *malformed)))
    bad_lines = csv_ingest.quarantined_lines_table(lake)
    bad_files = csv_ingest.quarantined_files_table(lake)
    assert_rows(bad_lines.read().drop("dt"), [("a", 4, "bad amount", "e2,a,n/a")])
    assert_rows(
        bad_files.read().select("file_name", "status"), [("b", "missing columns")]
    )
    assert_rows(
        csv_ingest.typed_rows_table(lake).read().drop("dt"), [("a", "e1", "a", 1.0)]
    )
    corrected = make_upload(3, MONDAY, "a", f"{HEADER}\ne2,a,2\n"), make_upload(
        4, MONDAY, "b", ""
    )
    csv_ingest.separate(
        lake, build_upload_feed(make_uploads_df(spark, *malformed, *corrected))
    )
    assert bad_lines.read().isEmpty() and bad_files.read().isEmpty()
    assert_rows(
        csv_ingest.typed_rows_table(lake).read().drop("dt"), [("a", "e2", "a", 2.0)]
    )


def test_export_overwrites_only_its_partitions_and_stores_unexported_rows(spark, lake):
    write_raw_csv(lake, TUESDAY, "e9,z,9")
    events = make_events_df(
        spark, event(MONDAY, " e1", 'a,"b"', 0.1), event(MONDAY, "e\n2", "a", 1.0)
    )
    for _ in range(2):
        csv_export.export(lake, events)
    assert_rows(
        csv_export.unexported_rows_table(lake).read().select("event_id"), [("e\n2",)]
    )
    reloaded_df = raw.read_raw_events(lake, [MONDAY, TUESDAY]).drop("dt")
    assert_rows(reloaded_df, [(" e1", 'a,"b"', 0.1), ("e9", "z", 9.0)])
    parsed_df = csv_checks.parse_events_by_name(
        raw.read_raw_feed(lake, [MONDAY, TUESDAY]).lines
    )
    assert_rows(parsed_df.drop("dt"), reloaded_df.collect())


def test_export_round_trips_special_characters_and_arbitrary_doubles(spark, lake):
    # Synthetic strings built from CSV metacharacters, whitespace and control characters.
    characters = "\",\\ \t\0#a'\x1a\x85 " + BOM
    texts = [
        None,
        *("".join(chars) for n in range(4) for chars in product(characters, repeat=n)),
    ]
    amount_bytes = np.random.default_rng(0).bytes(8 * len(texts))
    rows = list(zip(texts, reversed(texts), np.frombuffer(amount_bytes).tolist()))
    dates = csv_export.export(
        lake, make_events_df(spark, *(event(MONDAY, *row) for row in rows))
    )
    actual = raw.read_raw_events(lake, dates, strict_numbers=False).drop("dt").collect()
    expected = [
        (event_id or None, category or None, amount)
        for event_id, category, amount in rows
    ]
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, expected))


def test_rejected_rows_are_quarantined_unchanged(spark, lake):
    invalid_rows = [event(MONDAY, " ", " A", 1.0), event(MONDAY, "e ", "\t", 2.0)]
    stage_cleansed(
        lake,
        make_events_df(spark, *invalid_rows, event(MONDAY, "e", " A", 3.0)),
        [MONDAY],
    )
    quarantined_df = spark.read.parquet(lake.path("quarantine/events_rows"))
    assert_rows(
        quarantined_df.select("event_id", "category", "reason"),
        [(" ", " A", "missing id"), ("e ", "\t", "missing category")],
    )
    assert_rows(lake.staging.read(), [("a", 1, 3.0, MONDAY)])


def test_write_splits_only_skewed_partition_into_multiple_files(spark, lake):
    day = (
        F.when(F.col("id") % 1000 == 0, TUESDAY)
        .otherwise(MONDAY)
        .cast("date")
        .alias("dt")
    )
    df = spark.range(200_000, numPartitions=8).select("id", day)
    table = lake.table("balanced", df.schema)
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        table.replace(df)
    large_partition, small_partition = sorted(
        file_sizing.file_statistics(table).collect()
    )
    assert large_partition.n_files >= 4 and small_partition.n_files == 1
    assert table.read().count() == 200_000


@pytest.mark.parametrize("estimated_bytes", [1, 2_000_000, 9_000_000])
def test_files_meet_target_size_despite_inaccurate_estimate(
    spark, lake, estimated_bytes
):
    target_bytes = 256 * 1024
    day = F.when(F.col("id") < 100, TUESDAY).otherwise(MONDAY).cast("date").alias("dt")
    df = spark.range(50_000).select(
        "id", F.md5(F.col("id").cast("string")).alias("text"), day
    )
    table = lake.table("sized", df.schema)
    file_sizing.write_sized_files(df, table, estimated_bytes, target_bytes)
    large_partition, small_partition = sorted(
        file_sizing.file_statistics(table).collect()
    )
    assert small_partition.n_files == 1
    assert large_partition.max_file_bytes <= target_bytes
    assert (
        1 < large_partition.n_files <= 1 + large_partition.n_bytes / (target_bytes / 4)
    )
    assert table.read().count() == 50_000 and df.exceptAll(table.read()).isEmpty()


def test_small_partitions_are_written_as_single_files(spark, data_dir):
    partition_stats = sized_partition_write(spark, data_dir).collect()
    expected = fetch_rows(
        data_dir, "SELECT dt, count(*), sum(amount), 1 FROM raw_events GROUP BY dt"
    )
    assert_rows([row[:4] for row in partition_stats], expected)
    assert all(row.n_bytes == row.max_file_bytes > 0 for row in partition_stats)
