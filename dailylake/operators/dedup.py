"""Deterministic deduplication and reports on the dropped rows.

``dropDuplicates`` keeps whichever row a task reads first, so a rerun can publish different
totals when duplicates conflict. This module keeps the first row in sort order. It is selected by
an aggregation, so each task shuffles one row per key however many duplicates it reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.functions.ordering import nulls_last_sort_key

# The id comes first because the aggregation sorts by its keys and the id is the most selective.
EVENT_KEY = ("event_id", "dt")
PAYLOAD_COLUMNS = ("category", "amount")


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` and then all other columns, nulls last.

    Null is treated as a regular key value. ``measures`` are aggregates over all rows of the key.
    """
    columns = [name for name in df.columns if name not in measures]
    sort_columns = [
        *order_by,
        *(name for name in columns if name not in (*keys, *order_by)),
    ]
    grouped = df.groupBy(*keys).agg(
        F.min(nulls_last_sort_key(*sort_columns)).alias("_least"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return grouped.select(
        *(name if name in keys else f"_least.{name}" for name in columns), *measures
    )


def select_events_with_id(events: DataFrame) -> DataFrame:
    """Select the date, id and payload of rows with a non-null id.

    Null ids are excluded because deduplication would collapse them into a single event.
    """
    return events.filter(F.col("event_id").isNotNull()).select(
        "dt", "event_id", *PAYLOAD_COLUMNS
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per logical date and event id."""
    return keep_first_per_key(select_events_with_id(events), EVENT_KEY, PAYLOAD_COLUMNS)


def drop_exact_duplicates(events: DataFrame) -> DataFrame:
    """Deduplicate on date, id and payload together, for feeds without a reliable id."""
    return events.select("dt", "event_id", *PAYLOAD_COLUMNS).distinct()


def deduplicate_events_with_counts(events: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_events`, but add ``n_copies`` and distinct ``n_versions`` per key."""
    versions = select_events_with_id(events).groupBy("dt", "event_id", *PAYLOAD_COLUMNS)
    return keep_first_per_key(
        versions.agg(F.count("*").alias("n_copies")),
        EVENT_KEY,
        PAYLOAD_COLUMNS,
        n_copies=F.sum("n_copies"),
        n_versions=F.count("*"),
    )


def duplicate_accounting(events: DataFrame) -> DataFrame:
    """Count unique events, dropped duplicates and rows with a null id for each date."""
    has_id = F.col("event_id").isNotNull()
    n_copies = F.col("copies")
    key_stats = events.groupBy(*EVENT_KEY).agg(
        F.count("*").alias("copies"), _payloads_conflict().alias("conflicting")
    )
    return key_stats.groupBy("dt").agg(
        F.sum(n_copies).alias("n_rows"),
        F.sum(F.when(has_id, 0).otherwise(n_copies)).alias("n_null_id"),
        F.count("event_id").alias("n_events"),
        F.sum(F.when(has_id, n_copies - 1).otherwise(0)).alias("n_dropped"),
        F.count_if(has_id & (n_copies > 1)).alias("n_repeated_ids"),
        F.count_if(has_id & F.col("conflicting")).alias("n_conflicting_ids"),
    )


def ids_on_several_dates(events: DataFrame) -> DataFrame:
    """Return ids that appear on multiple logical dates and are therefore counted more than once."""
    id_stats = (
        select_events_with_id(events)
        .groupBy("event_id")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            # The set holds at most one entry per calendar day, even for a hot key.
            F.size(F.collect_set("dt")).cast("long").alias("n_dates"),
            F.count("*").alias("n_rows"),
            _payloads_conflict().alias("conflicting"),
        )
    )
    return id_stats.filter(F.col("n_dates") > 1)


def _payloads_conflict() -> Column:
    """Check whether a group's payloads differ, without a distinct count or a second shuffle."""
    payload = F.struct(*PAYLOAD_COLUMNS)
    return F.min(payload) != F.max(payload)
