"""Comparisons between runs that ignore row order and file layout."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.functions.numbers import is_finite
from dailylake.functions.sums import stable_sum

_NULL_TEXT = "<null>"
_WIDE_INTEGER = "decimal(20,0)"


def summarize_by_date(totals: DataFrame) -> DataFrame:
    """Return n_categories, n_events, total and a row digest for each run_date of a totals table.

    The digest hashes values at full precision, so it shows whether two runs are identical.
    """
    value_columns = ["category", "cnt", "total"]
    row_hash = F.xxhash64(*value_columns, *(F.isnull(name) for name in value_columns))
    return totals.groupBy("run_date").agg(
        F.count("*").alias("n_categories"),
        F.sum("cnt").alias("n_events"),
        stable_sum("total").alias("total"),
        F.md5(F.sum(row_hash.cast(_WIDE_INTEGER)).cast("string")).alias("digest"),
    )


def compare_versions(versions: Mapping[str, DataFrame]) -> DataFrame:
    """Return each version's n_categories and digest per run_date, or null if it lacks the date."""
    summaries = (
        summarize_by_date(totals).select(
            "run_date", F.struct("n_categories", "digest").alias(name)
        )
        for name, totals in versions.items()
    )
    return reduce(lambda left, right: left.join(right, "run_date", "full"), summaries)


def fingerprints(totals: DataFrame, *group_columns: str) -> DataFrame:
    """Return n_rows and a fingerprint, grouped by run_date and any ``group_columns``.

    The fingerprint sums 32 bits of each row's MD5 modulo 2^63, with the total rounded to whole
    cents. It ignores floating-point noise and can be reproduced in any SQL engine.
    """
    row_text = F.concat_ws(
        "|",
        F.coalesce("category", F.lit(_NULL_TEXT)),
        "cnt",
        F.coalesce(_format_cents(F.col("total")), F.lit(_NULL_TEXT)),
    )
    row_hash = F.conv(F.substring(F.md5(row_text), 1, 8), 16, 10).cast("long")
    checksum = F.sum(row_hash.cast(_WIDE_INTEGER)) % F.lit(str(2**63)).cast(
        _WIDE_INTEGER
    )
    return totals.groupBy(*group_columns, "run_date").agg(
        F.count("*").alias("n_rows"), checksum.cast("long").alias("fingerprint")
    )


def compare_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return both tables' row count, cnt and total for every run_date and category in either.

    Aggregating the union once avoids two aggregations and a full outer join.
    """
    combined = _prefix_measures(old, "old").unionByName(
        _prefix_measures(new, "new"), allowMissingColumns=True
    )
    measures = []
    for prefix in ("old", "new"):
        measures += [
            F.count(f"{prefix}_rows").alias(f"{prefix}_rows"),
            F.sum(f"{prefix}_cnt").alias(f"{prefix}_cnt"),
            stable_sum(f"{prefix}_total").alias(f"{prefix}_total"),
        ]
    return combined.groupBy("run_date", "category").agg(*measures)


def diff_totals(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return the keys that were added, removed or changed on dates present in both tables."""
    # Safe to broadcast: at most one row per calendar day.
    common_dates = F.broadcast(
        _distinct_run_dates(old).join(_distinct_run_dates(new), "run_date")
    )
    compared = compare_totals(
        *(df.join(common_dates, "run_date", "left_semi") for df in (old, new))
    )
    is_unchanged = (
        (F.col("old_rows") == F.col("new_rows"))
        & F.col("old_cnt").eqNullSafe(F.col("new_cnt"))
        & nearly_equal(F.col("old_total"), F.col("new_total"), tolerance)
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    keys = compared.columns[:2]
    measures = compared.columns[2:]
    return compared.filter(~is_unchanged).select(
        *keys, change_type.alias("change"), *measures
    )


def nearly_equal(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether two doubles are both null or within a relative or absolute ``tolerance``."""
    diff = F.abs(left - right)
    is_close = is_finite(diff) & (
        diff <= tolerance * F.greatest(F.lit(1), F.abs(left), F.abs(right))
    )
    return left.eqNullSafe(right) | F.coalesce(is_close, F.lit(False))


def _distinct_run_dates(totals: DataFrame) -> DataFrame:
    return totals.select("run_date").distinct()


def _prefix_measures(totals: DataFrame, prefix: str) -> DataFrame:
    return totals.select(
        "run_date",
        "category",
        F.lit(1).alias(f"{prefix}_rows"),
        F.col("cnt").alias(f"{prefix}_cnt"),
        F.col("total").alias(f"{prefix}_total"),
    )


def _format_cents(total: Column) -> Column:
    """Format a total as whole cents: exact up to 4e37, and to 17 significant digits beyond."""
    cents = F.round(total * 100)
    # Spark prints only a double's leading digits, so split it at 2^62 into two exact parts.
    low = cents % float(2**62)
    high = ((cents - low) / float(2**62)).try_cast("long").cast("decimal(19,0)")
    exact_cents = high * 2**62 + low.try_cast("long")
    candidates = (
        number.cast("string") for number in (cents.try_cast("long"), exact_cents)
    )
    return F.when(
        is_finite(total), F.coalesce(*candidates, F.format_string("%.0f", cents))
    )
