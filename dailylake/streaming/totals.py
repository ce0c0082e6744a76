"""Incremental daily totals over an event stream.

A late duplicate can supersede an event's current row and move it to another category, and a
streaming aggregation cannot retract the old value. The deduplicated rows are therefore stored,
bucketed by event ID. Each batch looks up its IDs there and records additions and retractions per
category. Shuffle volume thus scales with batch size and category count, not the day's history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dailylake.functions.dates import as_run_date, count_rows_by_date
from dailylake.functions.numbers import is_finite
from dailylake.functions.ordering import nulls_last_sort_key
from dailylake.functions.sums import (
    PARTIAL_SUM_SCHEMA,
    merge_partial_sums,
    partial_sum,
    finalize_partial_sums,
)
from dailylake.operators.dedup import EVENT_KEY, PAYLOAD_COLUMNS, select_events_with_id
from dailylake.plans import daily
from dailylake.plans.outcomes import OUTCOME_SCHEMA, outcomes_to_dataframe
from dailylake.schemas import (
    BIGINT,
    DATE,
    DATED_EVENT_SCHEMA,
    DOUBLE,
    STRING,
    build_schema,
)
from dailylake.scratch import materialize
from dailylake.sources.lake import Lake
from dailylake.sources.partitioned import PartitionedTable
from dailylake.streaming.feeds import follow, get_stream_path
from dailylake.streaming.journal import Journal

_GROUP = ["dt", "category", "magnitude"]
_SUBTOTALS = build_schema(
    dt=DATE, category=STRING, magnitude=DOUBLE, cnt=BIGINT, subtotal=PARTIAL_SUM_SCHEMA
)
# Amounts up to this size can be summed exactly, so they share one magnitude group.
_ORDINARY_AMOUNT = 2.0**48


def keep_staged(
    lake: Lake, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep the deduplicated totals in staging up to date."""

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        daily.stage_totals(lake, *_update_totals(lake, "totals", batch, batch_id))

    return follow(lake, "totals", events, stage_batch, interval)


def keep_published(
    lake: Lake, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stage, validate and republish a date whenever it receives rows."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        outcomes = daily.run_from_totals(
            lake, *_update_totals(lake, "publish", batch, batch_id)
        )
        _get_outcomes_table(lake).replace(
            outcomes_to_dataframe(lake.spark, outcomes), balance=False
        )

    return follow(lake, "publish", events, publish_batch, interval)


def read_latest_statuses(lake: Lake) -> DataFrame:
    """Read the latest status recorded by :func:`keep_published` for each run_date."""
    return _get_outcomes_table(lake).read().select("run_date", "status")


def _get_outcomes_table(lake: Lake) -> PartitionedTable:
    path = get_stream_path(lake, "publish", "outcomes")
    return PartitionedTable(lake.spark, path, OUTCOME_SCHEMA, "run_date")


def _update_totals(
    lake: Lake, name: str, batch: DataFrame, batch_id: int
) -> tuple[DataFrame, list[str]]:
    """Apply a batch and return the running totals of the affected dates, and those dates."""
    event_journal = Journal(
        lake.spark,
        get_stream_path(lake, name, "kept"),
        DATED_EVENT_SCHEMA,
        key="event_id",
    )
    subtotal_journal = Journal(
        lake.spark,
        get_stream_path(lake, name, "sums"),
        _SUBTOTALS,
        combine=_merge_subtotals,
    )
    row_counts = count_rows_by_date(batch)
    changelog = materialize(
        _compute_changelog(
            batch, event_journal.look_up(batch, row_counts, before=batch_id)
        )
    )
    event_journal.append(changelog.filter(F.col("sign") > 0), batch_id)
    subtotal_journal.append(_compute_signed_subtotals(changelog), batch_id)
    return _compute_totals(subtotal_journal.read(row_counts)), sorted(row_counts)


def _compute_changelog(batch: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return upserted rows with ``sign`` 1 and the rows they supersede with ``sign`` -1."""
    candidates = select_events_with_id(batch).withColumn("is_known", F.lit(False))
    candidates = candidates.unionByName(existing_df.withColumn("is_known", F.lit(True)))
    payload = nulls_last_sort_key(*PAYLOAD_COLUMNS)
    events = candidates.groupBy(*EVENT_KEY).agg(
        F.min(payload).alias("new"),
        F.min(F.when(F.col("is_known"), payload)).alias("old"),
    )
    changed_df = events.filter("NOT new <=> old")
    signed_df = changed_df.selectExpr(
        *EVENT_KEY, "stack(2, 1, new, -1, old) AS (sign, payload)"
    )
    payload = (f"payload.{name}" for name in PAYLOAD_COLUMNS)
    return signed_df.filter(F.isnotnull("payload")).select(*EVENT_KEY, *payload, "sign")


def _compute_signed_subtotals(changelog: DataFrame) -> DataFrame:
    """Aggregate the changelog into signed subtotals by date, category and amount magnitude.

    Summing huge and small amounts loses precision, and an infinite amount cannot be retracted
    at all. Grouped by magnitude, neither affects the total once its group's count reaches 0.
    Null and non-finite amounts use their own value as the magnitude.
    """
    amount = F.col("amount")
    exponent = F.floor(F.log2(F.greatest(F.abs(amount), F.lit(_ORDINARY_AMOUNT)))).cast(
        "double"
    )
    signed_df = changelog.withColumns(
        {
            "magnitude": F.when(is_finite(amount), exponent).otherwise(amount),
            "amount": F.when(~is_finite(amount), 0.0).otherwise(amount * F.col("sign")),
        }
    )
    measures = F.sum("sign").alias("cnt"), partial_sum("amount").alias("subtotal")
    return signed_df.groupBy(*_GROUP).agg(*measures)


def _merge_subtotals(subtotals: DataFrame) -> DataFrame:
    measures = F.sum("cnt").alias("cnt"), merge_partial_sums("subtotal").alias(
        "subtotal"
    )
    return subtotals.groupBy(*_GROUP).agg(*measures)


def _compute_totals(subtotals: DataFrame) -> DataFrame:
    magnitude = F.col("magnitude")
    non_finite_sum = F.zeroifnull(F.sum(F.when(~is_finite(magnitude), magnitude)))
    grouped = (
        _merge_subtotals(subtotals).filter(F.col("cnt") > 0).groupBy("dt", "category")
    )
    total = finalize_partial_sums("subtotal") + non_finite_sum
    totals = grouped.agg(F.sum("cnt").alias("cnt"), total.alias("total"))
    return totals.select("category", "cnt", "total", as_run_date())
