"""Logical date helpers, independent of the session time zone and the current date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_run_date(column: str = "dt") -> Column:
    """Cast a date column to a YYYY-MM-DD string aliased as ``run_date``."""
    return F.col(column).cast("string").alias("run_date")


def is_late() -> Column:
    """Check whether a row landed on a later day than its logical date."""
    return F.col("landed_at").cast("date") > F.col("dt")


def week_start(column: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(F.col(column).cast("date"), "week")


def hour_start(column: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour."""
    midnight = F.col(column).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(column))


def date_range(start_date: str, end_date: str) -> list[str]:
    """Return all dates from ``start_date`` to ``end_date`` inclusive, as YYYY-MM-DD strings."""
    start = date.fromisoformat(start_date)
    num_days = (date.fromisoformat(end_date) - start).days + 1
    return [str(start + timedelta(offset)) for offset in range(num_days)]


def distinct_dates(df: DataFrame, column: str = "dt") -> list[str]:
    """Return the sorted distinct dates in ``df``. Low cardinality makes them safe to collect."""
    return sorted(str(day) for (day,) in df.select(column).distinct().collect())


def count_rows_by_date(df: DataFrame) -> dict[str, int]:
    """Return the row count for each date in ``df``."""
    return {str(day): count for day, count in df.groupBy("dt").count().collect()}


def date_filter(dates: list[str], column: str = "dt") -> Column:
    """Build a date predicate that is pushed down to the scan, so other dates are not read."""
    return F.col(column).isin([date.fromisoformat(day) for day in dates])


def build_date_spine(df: DataFrame, column: str) -> DataFrame:
    """Return one row per day from the min to the max of ``column``, including missing dates."""
    date_col = F.col(column).cast("date")
    range_df = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
    spine_df = range_df.select(F.explode("days").alias(column))
    return spine_df.select(F.col(column).cast(df.schema[column].dataType))
