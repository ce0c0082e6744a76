"""Maintain a table with one current row per business key by upserting incoming batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.dates import distinct_dates, count_rows_by_date
from dailylake.operators.dedup import PAYLOAD_COLUMNS, keep_first_per_key
from dailylake.schemas import DATE, EVENT_SCHEMA, TIMESTAMP, build_schema
from dailylake.sources.lake import Lake
from dailylake.sources.versioned import Version, VersionedTable

DELIVERY_SCHEMA = build_schema(EVENT_SCHEMA, dt=DATE, landed_at=TIMESTAMP)
CURRENT_EVENT_SCHEMA = build_schema(DELIVERY_SCHEMA, first_landed_at=TIMESTAMP)

_MAX_ATTEMPTS = 10


def current_events_table(lake: Lake) -> VersionedTable:
    """Return the table maintained by :func:`upsert_events`."""
    path = lake.path(f"curated/{lake.dataset}_current")
    return VersionedTable(lake.spark, path, CURRENT_EVENT_SCHEMA, key="event_id")


def upsert_events(lake: Lake, events: DataFrame) -> None:
    """Insert new event IDs and update existing ones.

    The row with the latest ``landed_at`` is kept, so upserts are idempotent and order-independent.
    Only date partitions that gain or may lose a row are rewritten, in one atomic commit. An
    interrupted upsert leaves the table unchanged, and a commit conflict triggers a retry.
    """
    table = current_events_table(lake)
    incoming_df = (
        events.filter(F.col("event_id").isNotNull())
        .withColumn("first_landed_at", F.col("landed_at"))
        .select(*CURRENT_EVENT_SCHEMA.names)
    )
    if not (counts_by_date := count_rows_by_date(incoming_df)):
        return
    for _ in range(_MAX_ATTEMPTS):
        if table.commit(_build_merged_version(table, incoming_df, counts_by_date)):
            return
    raise RuntimeError(
        f"other merges kept changing {table.path}; this delivery was not merged"
    )


def _build_merged_version(
    table: VersionedTable, incoming_df: DataFrame, counts_by_date: dict[str, int]
) -> Version:
    """Merge per bucket, shuffling only the incoming rows and existing rows with matching IDs."""
    base_version = table.current()
    n_incoming = sum(counts_by_date.values())
    matched_df = table.look_up(base_version.of_dates(), incoming_df, n_incoming)
    affected_dates = {*counts_by_date, *distinct_dates(matched_df)}
    latest_df = table.deal(_get_latest_records(incoming_df.unionByName(matched_df)))
    if not (folders := base_version.of_dates(affected_dates)):
        return table.prepare(base_version, latest_df, affected_dates)
    with table.scan(folders) as existing_df:
        unchanged_df = existing_df.join(
            table.keys_of(matched_df, n_incoming), "event_id", "left_anti"
        )
        return table.prepare(
            base_version, unchanged_df.unionByName(latest_df), affected_dates
        )


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest row per event ID, temporarily negating times so that it sorts first."""
    epoch = F.expr("timestamp_ntz'1970-01-01'")
    negated_times = {"landed_at": epoch - F.col("landed_at"), "dt": -F.unix_date("dt")}
    restored_times = {
        "landed_at": epoch - F.col("landed_at"),
        "dt": F.date_from_unix_date(-F.col("dt")),
    }
    latest_df = keep_first_per_key(
        df.withColumns(negated_times),
        ["event_id"],
        [*negated_times, *PAYLOAD_COLUMNS],
        first_landed_at=F.min("first_landed_at"),
    )
    return latest_df.withColumns(restored_times)
