"""Streaming ingestion of CSV uploads, where a new version of a file supersedes the old one.

Each upload is parsed once and its rows are stored with its upload_id. A newer version replaces
that file's entry in the uploads journal, so no other file is reread. The readers in this module
filter out superseded rows, which are dropped when their segment is next compacted.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dailylake.functions.dates import distinct_dates
from dailylake.functions.sums import stable_sum
from dailylake.operators import csv_checks
from dailylake.operators.joins import lookup_join
from dailylake.schemas import (
    MALFORMED_LINE_SCHEMA,
    BIGINT,
    DATE,
    FILE_EVENT_SCHEMA,
    STRING,
    STRING_ARRAY,
    build_schema,
)
from dailylake.scratch import cached, materialize
from dailylake.sources.lake import Lake
from dailylake.sources.uploads import get_latest_uploads, build_upload_feed
from dailylake.streaming.feeds import follow, get_stream_path
from dailylake.streaming.journal import Journal

_UPLOADS = build_schema(dt=DATE, file_name=STRING, upload_id=BIGINT, names=STRING_ARRAY)


def ingest_uploads(
    lake: Lake, uploads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep the typed rows and the quarantine in sync with the latest version of every file.

    Uploads that are no newer than the stored version are not parsed, so out-of-order and
    duplicate deliveries do not affect the result.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        existing_df = get_latest_uploads(
            _get_uploads_journal(lake).read(distinct_dates(batch), before=batch_id)
        )
        existing_df = existing_df.select(
            "dt", "file_name", F.col("upload_id").alias("known_id")
        )
        joined_df = lookup_join(batch, existing_df, ["dt", "file_name"], "left")
        new_uploads = joined_df.filter("known_id IS NULL OR upload_id > known_id")
        feed = build_upload_feed(new_uploads, with_ids=True)
        with cached(csv_checks.checked_lines(feed.lines, "upload_id")) as lines:
            _lines(lake, "rows", FILE_EVENT_SCHEMA).append(
                lines.filter("reason IS NULL"), batch_id
            )
            _lines(lake, "quarantine", MALFORMED_LINE_SCHEMA).append(
                lines.filter("reason IS NOT NULL"), batch_id
            )
        _get_uploads_journal(lake).append(feed.files, batch_id)

    return follow(lake, "uploads", uploads, ingest_batch, interval)


def read_typed_rows(lake: Lake) -> DataFrame:
    """Read the valid rows from the current version of every file."""
    return _filter_to_current_uploads(
        lake, _lines(lake, "rows", FILE_EVENT_SCHEMA).read()
    )


def read_quarantined_lines(lake: Lake) -> DataFrame:
    """Read the malformed lines from each file's current version, with location and reason."""
    return _filter_to_current_uploads(
        lake, _lines(lake, "quarantine", MALFORMED_LINE_SCHEMA).read()
    )


def read_quarantined_files(lake: Lake) -> DataFrame:
    """Return the files whose current version was rejected for schema drift in its header."""
    return csv_checks.drifted_files(_read_current_files(lake))


def summarize_ingestion(lake: Lake) -> DataFrame:
    """Count files, drifted files, and valid and malformed lines per date; sum the valid amounts."""
    tables_by_metric = {
        "n_files": _read_current_files(lake),
        "n_drifted": read_quarantined_files(lake),
        "n_bad": read_quarantined_lines(lake),
    }
    rows = read_typed_rows(lake).select("dt", F.lit("n_good").alias("kind"), "amount")
    for metric, table in tables_by_metric.items():
        rows = rows.union(table.select("dt", F.lit(metric), F.lit(None)))
    metrics = ("n_files", "n_drifted", "n_good", "n_bad")
    return rows.groupBy("dt").agg(
        *(F.count_if(F.col("kind") == metric).alias(metric) for metric in metrics),
        stable_sum("amount").alias("total"),
    )


def _get_uploads_journal(lake: Lake) -> Journal:
    return Journal(
        lake.spark,
        get_stream_path(lake, "uploads", "files"),
        _UPLOADS,
        combine=_deduplicate_uploads,
    )


def _lines(lake: Lake, name: str, schema: StructType) -> Journal:
    path = get_stream_path(lake, "uploads", name)
    filter_current = partial(_filter_to_current_uploads, lake)
    return Journal(
        lake.spark, path, build_schema(schema, upload_id=BIGINT), combine=filter_current
    )


def _deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    return get_latest_uploads(uploads, names=F.col("names"))


def _read_current_files(lake: Lake, dates: list[str] | None = None) -> DataFrame:
    return _deduplicate_uploads(_get_uploads_journal(lake).read(dates))


def _filter_to_current_uploads(lake: Lake, rows: DataFrame) -> DataFrame:
    join_keys = ["dt", "file_name", "upload_id"]
    current_df = materialize(
        _read_current_files(lake, distinct_dates(rows)).select(*join_keys)
    )
    return lookup_join(rows, current_df, join_keys).select(*rows.columns)
