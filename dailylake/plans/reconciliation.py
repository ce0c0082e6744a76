"""Reconcile published dates against the current raw data.

Late-arriving or withdrawn files, a faulty run or a lost curated file can leave a date with a
success marker but incorrect data. Reconciliation is read-only; reported dates need a rerun.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.dates import distinct_dates, date_filter
from dailylake.functions.sums import stable_sum
from dailylake.operators.aggregate import daily_totals
from dailylake.operators.compare import nearly_equal, compare_totals
from dailylake.schemas import BOOLEAN, STRING, build_schema
from dailylake.scratch import materialize
from dailylake.session import create_small_dataframe
from dailylake.sources.lake import Lake

MATCH = "match"
MISMATCH = "mismatch"
NO_RAW = "no raw"
_MISMATCH_TYPES = ("missing", "extra", "changed")


class Reconciliation(NamedTuple):
    """Reconciliation results: one row per published date and one per mismatched category."""

    dates: DataFrame
    categories: DataFrame


def get_published_dates(lake: Lake, dates: list[str] | None = None) -> list[str]:
    """Return the dates that have a success marker, optionally restricted to ``dates``."""
    return [day for day in lake.curated.marked() if dates is None or day in dates]


def reconcile(
    lake: Lake,
    events: DataFrame,
    dates: list[str] | None = None,
    tolerance: float = 1e-9,
) -> Reconciliation:
    """Recompute daily totals from the raw ``events`` and compare them with the published totals.

    A category is 'missing' if it is only in the raw data, 'extra' if it is only published, and
    'changed' if the counts differ or the totals differ by more than the relative ``tolerance``.
    """
    dates = get_published_dates(lake, dates)
    events = events.filter(date_filter(dates))
    totals_match = nearly_equal(F.col("old_total"), F.col("new_total"), tolerance)
    mismatch_type = (
        F.when(F.col("old_rows") == 0, "missing")
        .when(F.col("new_rows") == 0, "extra")
        .when(~F.col("old_cnt").eqNullSafe(F.col("new_cnt")) | ~totals_match, "changed")
    )
    comparison_df = compare_totals(lake.published(dates), daily_totals(events)).select(
        "run_date",
        "category",
        mismatch_type.alias("finding"),
        F.zeroifnull("new_cnt").alias("raw_cnt"),
        F.zeroifnull("old_cnt").alias("published_cnt"),
        F.col("new_total").alias("raw_total"),
        F.col("old_total").alias("published_total"),
    )
    comparison_df = materialize(comparison_df)
    raw_dates = set(distinct_dates(events))
    has_raw_flags = [(day, day in raw_dates) for day in dates]
    dates_df = create_small_dataframe(
        lake.spark, has_raw_flags, build_schema(run_date=STRING, has_raw=BOOLEAN)
    )
    return Reconciliation(
        _summarize_by_date(comparison_df, dates_df),
        comparison_df.filter(F.col("finding").isNotNull()),
    )


def _summarize_by_date(comparison_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    status = (
        F.when(~F.bool_or("has_raw"), NO_RAW)
        .when(F.count("finding") > 0, MISMATCH)
        .otherwise(MATCH)
    )
    combined_df = comparison_df.unionByName(dates_df, allowMissingColumns=True)
    return combined_df.groupBy("run_date").agg(
        status.alias("status"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("raw_cnt", "published_cnt")
        ),
        *(stable_sum(name).alias(name) for name in ("raw_total", "published_total")),
        *(
            F.count_if(F.col("finding") == name).alias(f"n_{name}")
            for name in _MISMATCH_TYPES
        ),
    )
