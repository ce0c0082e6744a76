"""The data quality gate and other checks. Each scans its values once for any number of dates."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.schemas import TOTALS_SCHEMA
from dailylake.task_sizing import MAX_TASK_KEYS, aggregate_in_bounded_tasks

PASSED = "passed"
MISSING_COLUMNS = "missing columns"
ZERO_ROWS = "zero rows"
NULL_RATE = "null rate"


class QualityError(ValueError):
    """Raised when data fails the quality gate. The message starts with the failed check."""


def find_missing_columns(columns: Iterable[str]) -> list[str]:
    """Return the sorted names of totals table columns that are missing from ``columns``."""
    return sorted(set(TOTALS_SCHEMA.names).difference(columns))


def require_columns(totals: DataFrame) -> DataFrame:
    """Return ``totals``, or raise if a required column is missing. Extra columns are allowed."""
    if missing := find_missing_columns(totals.columns):
        raise QualityError(f"{MISSING_COLUMNS}: {', '.join(missing)}")
    return totals


def gate(totals: DataFrame, max_null_rate: float = 0.0) -> DataFrame:
    """Return n_rows, null_rate and the verdict for each ``run_date`` that has rows.

    ``has_null_column`` flags dates where a column is entirely null in at least one file, which
    is how a missing column appears when the file is read with a fixed schema.
    """
    totals_with_file = require_columns(totals).withColumn("_file", F.input_file_name())
    file_metrics = totals_with_file.groupBy("run_date", "_file").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("category")).alias("n_null"),
        F.least(*(F.count(name) for name in TOTALS_SCHEMA.names)).alias("least_filled"),
    )
    date_metrics = file_metrics.groupBy("run_date").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_null") / F.sum("n_rows")).alias("null_rate"),
        (F.min("least_filled") == 0).alias("has_null_column"),
    )
    verdict = F.when(F.col("null_rate") > max_null_rate, NULL_RATE).otherwise(PASSED)
    return date_metrics.withColumn("verdict", verdict)


def _null_rate(column: str) -> Column:
    return F.try_divide(F.count_if(F.isnull(column)), F.count("*"))


@dataclass(frozen=True)
class Rule:
    """A data quality rule that compares a per-date aggregate with a threshold.

    A rule fails if the observed value exceeds the threshold; ``must_exceed`` inverts the check.
    ``if_empty`` is used as the observed value for dates without rows.
    """

    name: str
    observed: Column
    threshold: float
    must_exceed: bool = False
    if_empty: float | None = None


def row_count_rule(more_than: float = 0) -> Rule:
    """Build a rule that requires each date's row count to exceed ``more_than``."""
    return Rule("row_count", F.count("*"), more_than, must_exceed=True, if_empty=0)


def null_rate_rule(column: str, at_most: float = 0) -> Rule:
    """Build a rule that limits a column's null rate on each date to ``at_most``."""
    return Rule(f"{column}_null_rate", _null_rate(column), at_most)


def duplicate_keys_rule(keys: Sequence[str], at_most: float = 0) -> Rule:
    """Build a rule that limits key duplicates per date to ``at_most``. Nulls compare equal."""
    n_duplicates = F.count("*") - F.count_distinct(F.struct(*keys))
    return Rule("repeated_keys", n_duplicates, at_most, if_empty=0)


def evaluate_rules(
    rows: DataFrame, days: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Evaluate every rule for each ``run_date`` in ``days``, without stopping at a failure."""
    observations = F.array(*(rule.observed.cast("double") for rule in rules))
    date_metrics = rows.groupBy("run_date").agg(observations.alias("observations"))
    results = []
    for index, rule in enumerate(rules):
        observed = F.coalesce(
            F.col("observations")[index], F.lit(rule.if_empty).cast("double")
        )
        exceeds_threshold = F.coalesce(observed > rule.threshold, F.lit(False))
        results.append(
            F.struct(
                F.lit(rule.name).alias("rule_name"),
                observed.alias("observed"),
                F.lit(float(rule.threshold)).alias("threshold"),
                (exceeds_threshold == rule.must_exceed).alias("passed"),
            )
        )
    return days.join(date_metrics, "run_date", "left").select(
        "run_date", F.inline(F.array(*results))
    )


def column_profile(
    rows: DataFrame,
    columns: Sequence[str],
    by: str = "dt",
    max_task_keys: int = MAX_TASK_KEYS,
) -> DataFrame:
    """Return row, null and exact distinct counts for each column, per value of ``by``."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            _null_rate(name).alias("null_rate"),
            F.count_distinct(name).alias("n_distinct"),
        )
        for name in columns
    ]
    return aggregate_in_bounded_tasks(
        rows.select(*dict.fromkeys([by, *columns])),
        lambda df: _aggregate_and_unpivot(df, by, profiles),
        max_task_keys,
        len(columns),
    )


def count_condition_matches(
    rows: DataFrame, conditions: Sequence[str], by: str = "dt"
) -> DataFrame:
    """Count the rows matching each Spark SQL expression in ``conditions``, per value of ``by``."""
    counts = [
        F.struct(
            F.lit(condition).alias("condition_text"),
            F.count("*").alias("n_rows"),
            F.count_if(F.expr(condition)).alias("n_matching"),
            (F.count_if(F.expr(condition)) / F.count("*")).alias("match_rate"),
        )
        for condition in conditions
    ]
    return _aggregate_and_unpivot(rows, by, counts)


def _aggregate_and_unpivot(
    rows: DataFrame, by: str, aggregates: list[Column]
) -> DataFrame:
    aggregated = rows.groupBy(by).agg(F.array(*aggregates).alias("results"))
    return aggregated.select(by, F.inline("results"))
