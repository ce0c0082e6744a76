"""Evaluate data quality rules beyond the quality gate and store all results by date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dailylake.operators import quality
from dailylake.schemas import BOOLEAN, DOUBLE, STRING, build_schema
from dailylake.session import create_small_dataframe
from dailylake.sources.lake import Lake
from dailylake.sources.partitioned import PartitionedTable

_RESULT_SCHEMA = build_schema(
    run_date=STRING, rule_name=STRING, observed=DOUBLE, threshold=DOUBLE, passed=BOOLEAN
)


def default_rules() -> list[quality.Rule]:
    """Return the per-date defaults: non-empty, unique non-null categories and few null totals."""
    return [
        quality.row_count_rule(more_than=0),
        quality.null_rate_rule("category", at_most=0),
        quality.null_rate_rule("total", at_most=0.2),
        quality.duplicate_keys_rule(["category"], at_most=0),
    ]


def rule_results_table(lake: Lake) -> PartitionedTable:
    """Return the results table written by :func:`check_rules`."""
    return lake.table(f"quality/{lake.totals}", _RESULT_SCHEMA, "run_date")


def check_rules(
    lake: Lake,
    totals: DataFrame,
    dates_df: DataFrame,
    rules: Sequence[quality.Rule] = (),
) -> None:
    """Evaluate ``rules`` (or the defaults) and overwrite results for each date in ``dates_df``."""
    rule_results_table(lake).replace(
        quality.evaluate_rules(totals, dates_df, rules or default_rules())
    )


def check_staged(
    lake: Lake, dates: list[str], rules: Sequence[quality.Rule] = ()
) -> DataFrame:
    """Evaluate the rules on the staged rows for ``dates`` and return the stored results."""
    dates_df = create_small_dataframe(
        lake.spark, [(day,) for day in dates], build_schema(run_date=STRING)
    )
    check_rules(lake, lake.staging.read(dates), dates_df, rules)
    return rule_results_table(lake).read(dates)
