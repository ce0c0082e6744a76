"""Streaming monitors for incoming data quality and task skew in running jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dailylake.functions.dates import hour_start, is_late
from dailylake.reports.stages import STAGE_KEYS
from dailylake.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from dailylake.session import scoped_settings, get_task_slots
from dailylake.sources.event_logs import get_successful_tasks
from dailylake.sources.lake import Lake
from dailylake.sources.partitioned import PartitionedTable
from dailylake.streaming.feeds import follow, get_stream_path
from dailylake.streaming.journal import Journal

_COUNTS = {
    "n_rows": BIGINT,
    "n_late": BIGINT,
    "n_null_id": BIGINT,
    "n_null_category": BIGINT,
}
# In these two schemas, dt is the arrival date.
_ARRIVALS = build_schema(dt=DATE, hour_start=TIMESTAMP, category=STRING, **_COUNTS)
_HOURS = build_schema(
    dt=DATE, hour_start=TIMESTAMP, **_COUNTS, top_category=STRING, top_share=DOUBLE
)
_STAGES = build_schema(
    log_name=STRING,
    stage_id=INT,
    stage_attempt=INT,
    n_tasks=BIGINT,
    sum_ms=BIGINT,
    max_ms=BIGINT,
    skewed=BOOLEAN,
    batch=BIGINT,
    # Stages have no date, so their journal uses a constant partition column instead.
    part=INT,
)
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_hourly_arrivals_table(lake: Lake) -> PartitionedTable:
    """Return the table maintained by :func:`monitor_arrivals`."""
    return lake.table(f"monitoring/{lake.dataset}_arrivals", _HOURS)


def monitor_arrivals(
    lake: Lake, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track late rows, null keys and the most frequent category per arrival hour.

    Only each batch's counts by hour and category are stored, never the raw rows.
    """
    path = get_stream_path(lake, "arrivals", "journal")
    journal = Journal(lake.spark, path, _ARRIVALS, combine=_sum_counts)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if dates := journal.append(_count_arrivals(batch), batch_id):
            get_hourly_arrivals_table(lake).replace(
                _aggregate_by_hour(journal.read(dates))
            )

    return follow(lake, "arrivals", events, process_batch, interval)


def read_running_stages(lake: Lake) -> DataFrame:
    """Read the latest row per stage from the table maintained by :func:`monitor_stages`."""
    return _get_latest_stage_updates(_get_stage_updates_journal(lake).read()).drop(
        "batch", "part"
    )


def monitor_stages(
    lake: Lake, lines: DataFrame, interval: str | None = None, factor: int = 3
) -> StreamingQuery:
    """Flag stages whose longest task takes over ``factor`` times the mean of the others.

    The streaming aggregation keeps three state values per stage: count, sum and maximum.
    Each batch appends rows only for the stages it changed, so its cost does not grow with
    the table.
    """
    n_tasks = F.count("*")
    sum_ms = F.sum("duration_ms")
    max_ms = F.max("duration_ms")
    stage_metrics = (
        get_successful_tasks(lines)
        .groupBy(*STAGE_KEYS)
        .agg(
            n_tasks.alias("n_tasks"),
            sum_ms.alias("sum_ms"),
            max_ms.alias("max_ms"),
            (max_ms * (n_tasks - 1) > factor * (sum_ms - max_ms)).alias("skewed"),
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumns(
            {"batch": F.lit(batch_id).cast("long"), "part": F.lit(0)}
        )
        _get_stage_updates_journal(lake).append(updates, batch_id)

    # Each shuffle partition has a state store that every batch must open and commit.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(get_task_slots(lines.sparkSession))
    }
    with scoped_settings(lines.sparkSession, {**_STATE_ON_DISK, **shuffle_conf}):
        return follow(lake, "stages", stage_metrics, process_batch, interval)


def _get_stage_updates_journal(lake: Lake) -> Journal:
    path = get_stream_path(lake, "stages", "table")
    return Journal(
        lake.spark, path, _STAGES, combine=_get_latest_stage_updates, column="part"
    )


def _get_latest_stage_updates(updates: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*updates.drop(*STAGE_KEYS).columns), "batch")
    return (
        updates.groupBy(*STAGE_KEYS)
        .agg(latest.alias("newest"))
        .select(*STAGE_KEYS, "newest.*")
    )


def _count_arrivals(events: DataFrame) -> DataFrame:
    counts = events.groupBy(
        hour_start("landed_at").alias("hour_start"), "category"
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_late()).alias("n_late"),
        F.count_if(F.isnull("event_id")).alias("n_null_id"),
        F.count_if(F.isnull("category")).alias("n_null_category"),
    )
    return counts.withColumn("dt", F.col("hour_start").cast("date"))


def _sum_counts(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy("dt", "hour_start", "category")
    return grouped.agg(*(F.sum(name).alias(name) for name in _COUNTS))


def _aggregate_by_hour(counts: DataFrame) -> DataFrame:
    sort_key = F.struct((-F.col("n_rows")).alias("rank"), "category", "n_rows")
    top_category = F.min(F.when(F.col("category").isNotNull(), sort_key))
    by_hour = _sum_counts(counts).groupBy("dt", "hour_start")
    return by_hour.agg(
        *(F.sum(name).alias(name) for name in _COUNTS),
        top_category["category"].alias("top_category"),
        (top_category["n_rows"] / F.sum("n_rows")).alias("top_share"),
    )
