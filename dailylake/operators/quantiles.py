"""Exact quantiles per group, with support for heavily skewed groups.

Spark's ``percentile`` buffers all distinct values of a group in one task's memory, so it is
used only after a count confirms that all groups are small. Otherwise, values are ranked by a
running count that distributes a large group across many tasks.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.operators.running import MAX_GROUP_ROWS, has_large_group, running
from dailylake.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Mapping[str, float]],
    measures: Sequence[Column] = (),
    max_group_rows: int = MAX_GROUP_ROWS,
    frequency: str | None = None,
) -> DataFrame:
    """Return one row per key with regular aggregates (``measures``) and interpolated quantiles.

    ``quantiles`` defines the outputs per column, as in ``{"amount": {"median_amount": 0.5}}``.
    For pre-aggregated input, ``frequency`` names the column that holds each value's count.
    Null values are ignored; null keys form their own group. ``df`` is read more than once, so
    materialize it first if it is expensive.
    """
    if not has_large_group(df, keys, max_group_rows):
        return df.groupBy(*keys).agg(*measures, *_percentiles(quantiles, frequency))
    result = df.groupBy(F.struct(*keys).alias("_key")).agg(
        F.lit(0).alias("_any"), *measures
    )
    for column, fractions in quantiles.items():
        counts = _value_counts(df, keys, column, frequency)
        column_quantiles = _quantiles_from_counts(
            counts, keys, fractions, max_group_rows
        )
        result = result.join(column_quantiles, "_key", "left")
    return result.select("_key.*", *result.drop("_key", "_any").columns)


def _percentiles(
    quantiles: Mapping[str, Mapping[str, float]], frequency: str | None
) -> Iterator[Column]:
    for column, fractions in quantiles.items():
        weight = F.col(frequency) if frequency else 1
        values = F.percentile(column, list(fractions.values()), weight)
        yield from (values[index].alias(name) for index, name in enumerate(fractions))


def _value_counts(
    df: DataFrame, keys: Sequence[str], column: str, frequency: str | None
) -> DataFrame:
    """Return the frequency (``_seen``) of each non-null ``_value`` per key."""
    non_null = df.filter(F.isnotnull(column))
    value = F.col(column).cast("double").alias("_value")
    if frequency:
        return non_null.select(*keys, value, F.col(frequency).alias("_seen"))
    return materialize(non_null.groupBy(*keys, value).agg(F.count("*").alias("_seen")))


def _quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    max_group_rows: int,
) -> DataFrame:
    # Each size row has a null value and sorts first, so the running max forward-fills its group.
    group_sizes = counts.groupBy(*keys).agg(F.sum("_seen").alias("_size"))
    ranked = running(
        counts.unionByName(group_sizes, allowMissingColumns=True),
        keys,
        ["_value"],
        {"_seen": F.sum, "_size": F.max},
        max_group_rows,
    )
    quantiles = ranked.groupBy(*keys).agg(
        *(
            _interpolate_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )
    return quantiles.select(F.struct(*keys).alias("_key"), *fractions)


def _interpolate_quantile(fraction: float) -> Column:
    """Build an aggregate that interpolates the ``fraction`` quantile between its nearest ranks."""
    position = (F.col("_size") - 1) * fraction
    lower = F.min(F.when(F.col("_seen") > F.floor(position), F.col("_value")))
    upper = F.min(F.when(F.col("_seen") > F.ceil(position), F.col("_value")))
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        (1 - weight) * lower + weight * upper
    )
