"""Deduplicate an at-least-once feed into an append-only table with one row per date and event id.

A streaming ``dropDuplicates`` would keep every key in executor state indefinitely and send all
duplicates of a hot key to one task. Instead, each micro-batch is deduplicated by aggregation and
anti-joined against the stored ids for its dates, which are bucketed and never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dailylake.functions.dates import count_rows_by_date
from dailylake.operators.dedup import EVENT_KEY, deduplicate_events
from dailylake.schemas import DATED_EVENT_SCHEMA
from dailylake.sources.lake import Lake
from dailylake.streaming.feeds import follow, get_stream_path
from dailylake.streaming.journal import Journal


def get_appended_events_table(lake: Lake) -> Journal:
    """Return the table that :func:`append_new_events` writes to."""
    return Journal(
        lake.spark,
        get_stream_path(lake, "unique", "table"),
        DATED_EVENT_SCHEMA,
        key="event_id",
    )


def append_new_events(
    lake: Lake, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each (date, event id) exactly once, on first arrival."""
    table = get_appended_events_table(lake)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.look_up(
            batch_df, count_rows_by_date(batch_df), before=batch_id
        )
        table.append(
            deduplicate_events(batch_df).join(
                existing_df, list(EVENT_KEY), "left_anti"
            ),
            batch_id,
        )

    return follow(lake, "unique", events, append_batch, interval)
