"""Export an events table to CSV files in the raw layer."""

from pyspark.sql import DataFrame

from dailylake.functions.dates import distinct_dates
from dailylake.schemas import DATED_EVENT_SCHEMA
from dailylake.sources.lake import Lake
from dailylake.sources.partitioned import PartitionedTable
from dailylake.sources.raw import write_raw_events


def unexported_rows_table(lake: Lake) -> PartitionedTable:
    """Return the quarantine table for rows not exported because they contain a multiline field."""
    return lake.table(f"quarantine/{lake.dataset}_unexported", DATED_EVENT_SCHEMA)


def export(lake: Lake, events: DataFrame) -> list[str]:
    """Overwrite the raw partitions for the dates in ``events`` and return those dates."""
    dates = distinct_dates(events)
    unexported_rows_table(lake).replace(write_raw_events(lake, events), dates)
    return dates
