"""Daily batch variants for late-arriving data, dirty data and alternative schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.dates import distinct_dates, is_late, date_filter
from dailylake.operators.aggregate import category_totals
from dailylake.operators.cleansing import cleanse_events, get_rejected_events
from dailylake.operators.compare import compare_totals
from dailylake.operators.dedup import drop_exact_duplicates
from dailylake.plans import daily
from dailylake.schemas import DATED_EVENT_SCHEMA
from dailylake.scratch import materialize
from dailylake.sources.lake import Lake
from dailylake.task_sizing import MAX_TASK_KEYS, aggregate_in_bounded_tasks


def restate_late_dates(lake: Lake, events: DataFrame) -> DataFrame:
    """Restage dates with late-arriving rows and return their totals before and after."""
    dates = distinct_dates(events.filter(is_late()))
    previous_totals = materialize(lake.staging.read(dates))
    daily.stage(lake, events, dates)
    return compare_totals(previous_totals, lake.staging.read(dates)).select(
        "run_date",
        "category",
        F.zeroifnull("old_cnt").alias("cnt_before"),
        F.col("old_total").alias("total_before"),
        F.zeroifnull("new_cnt").alias("cnt_after"),
        F.col("new_total").alias("total_after"),
    )


def stage_cleansed(
    lake: Lake, events: DataFrame, dates: list[str], salt: int = 1
) -> None:
    """Cleanse keys and stage the totals, quarantining rows without a valid key."""
    rejected_df = get_rejected_events(events.filter(date_filter(dates)))
    lake.table(f"quarantine/{lake.dataset}_rows", rejected_df.schema).replace(
        rejected_df, dates
    )
    daily.stage(lake, cleanse_events(events), dates, salt)


def stage_without_key(
    lake: Lake,
    events: DataFrame,
    dates: list[str],
    salt: int = 1,
    max_task_keys: int = MAX_TASK_KEYS,
) -> None:
    """Stage totals for a feed with unreliable IDs, dropping only exact duplicate rows."""
    totals = aggregate_in_bounded_tasks(
        events.filter(date_filter(dates)).select(*DATED_EVENT_SCHEMA.names),
        lambda df: category_totals(drop_exact_duplicates(df), salt),
        max_task_keys,
    )
    lake.staging.replace(totals, dates)


def run_dataset(
    lake: Lake, source_df: DataFrame, *, date: str, key: str, group: str, measure: str
) -> list[daily.Outcome]:
    """Run the daily batch on any table, given its date, key, group and measure columns.

    ``date`` may be a timestamp column; rows where it is null are skipped. Raw rows are written as
    Parquet to preserve their types and the distinction between empty strings and nulls.
    """
    events = source_df.filter(F.col(date).isNotNull()).select(
        F.col(date).cast("date").alias("dt"),
        F.col(key).alias("event_id"),
        F.col(group).cast("string").alias("category"),
        F.col(measure).cast("double").alias("amount"),
    )
    dates = distinct_dates(events)
    raw_table = lake.table(f"raw/{lake.dataset}", events.schema)
    raw_table.replace(events)
    return daily.run_from_events(lake, raw_table.read(dates), dates)
