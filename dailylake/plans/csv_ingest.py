"""Ingest CSV files into typed Parquet, quarantining unreadable input.

Each job overwrites all of the feed's dates in every table it writes, so ingesting a corrected
delivery leaves no stale data from the faulty one.
"""

from pyspark.sql import functions as F

from dailylake.functions.dates import distinct_dates, count_rows_by_date
from dailylake.operators import csv_checks
from dailylake.plans import daily
from dailylake.plans.outcomes import HEADER_DRIFT, Outcome
from dailylake.schemas import (
    MALFORMED_LINE_SCHEMA,
    FILE_EVENT_SCHEMA,
    FILE_HEADER_SCHEMA,
)
from dailylake.scratch import cached
from dailylake.sources.lake import Lake
from dailylake.sources.partitioned import PartitionedTable
from dailylake.sources.uploads import CsvFeed


def typed_rows_table(lake: Lake) -> PartitionedTable:
    """Return the table of typed rows parsed from the CSV lines."""
    return lake.table(f"typed/{lake.dataset}", FILE_EVENT_SCHEMA)


def quarantined_lines_table(lake: Lake) -> PartitionedTable:
    """Return the quarantine table for malformed lines, with their location and rejection reason."""
    return lake.table(f"quarantine/{lake.dataset}_lines", MALFORMED_LINE_SCHEMA)


def quarantined_files_table(lake: Lake) -> PartitionedTable:
    """Return the quarantine table for files that failed header validation."""
    return lake.table(f"quarantine/{lake.dataset}_files", FILE_HEADER_SCHEMA)


def get_incomplete_date_outcomes(lake: Lake, dates: list[str]) -> list[Outcome]:
    """Return a failed outcome for each date with files quarantined by the last job."""
    quarantine = quarantined_files_table(lake)
    return [
        Outcome(
            day,
            HEADER_DRIFT,
            f"n_left_out={n_files}, listed in {quarantine.folder(day)}",
        )
        for day, n_files in count_rows_by_date(quarantine.read(dates)).items()
    ]


def compact(lake: Lake, feed: CsvFeed) -> None:
    """Ingest all data lines from files with the expected header; unparseable fields become null."""
    dates = distinct_dates(feed.files)
    typed_rows_table(lake).replace(csv_checks.checked_lines(feed.lines), dates)
    quarantined_files_table(lake).replace(csv_checks.drifted_files(feed.files), dates)


def separate(lake: Lake, feed: CsvFeed) -> None:
    """Write valid lines as typed rows; quarantine malformed lines and files with header drift."""
    dates = distinct_dates(feed.files)
    with cached(csv_checks.checked_lines(feed.lines)) as lines:
        typed_rows_table(lake).replace(lines.filter(F.col("reason").isNull()), dates)
        quarantined_lines_table(lake).replace(
            lines.filter(F.col("reason").isNotNull()), dates
        )
    quarantined_files_table(lake).replace(csv_checks.drifted_files(feed.files), dates)


def stage_by_name(lake: Lake, feed: CsvFeed) -> None:
    """Stage totals from every file whose header has the three required columns, in any order."""
    dates = distinct_dates(feed.files)
    daily.stage(lake, csv_checks.parse_events_by_name(feed.lines), dates)
    quarantined_files_table(lake).replace(
        csv_checks.unreadable_files(feed.files), dates
    )
