"""Rollups and statistics at grains other than (date, category)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailylake.functions.dates import as_run_date, week_start
from dailylake.functions.sums import partial_sum, stable_sum, finalize_partial_sums
from dailylake.operators.dedup import deduplicate_events
from dailylake.operators.joins import lookup_join
from dailylake.operators.quantiles import exact_quantiles
from dailylake.scratch import materialize


def filter_published(totals: DataFrame, markers: DataFrame) -> DataFrame:
    """Filter an exported curated table to rows whose run_date has a success marker."""
    # Safe to broadcast: at most one row per calendar day.
    return totals.join(
        F.broadcast(markers.select("run_date").distinct()), "run_date", "left_semi"
    )


def weekly_totals(totals: DataFrame, markers: DataFrame) -> DataFrame:
    """Roll up published totals by week and category, flagging weeks with all seven days published."""
    published_dates = markers.select(
        "run_date", week_start("run_date").alias("week_start")
    ).distinct()
    is_complete = F.count("*").over(Window.partitionBy("week_start")) == 7
    # Safe to broadcast: at most one row per calendar day.
    published_totals = totals.join(
        F.broadcast(published_dates.withColumn("week_complete", is_complete)),
        "run_date",
    )
    # Count distinct days with a weekday bitmask to avoid a second shuffle.
    weekday_mask = F.bit_or(F.expr("shiftleft(1, weekday(date(run_date)))"))
    return published_totals.groupBy("week_start", "category").agg(
        F.sum("cnt").alias("cnt"),
        stable_sum("total").alias("total"),
        F.bit_count(weekday_mask).cast("long").alias("n_days"),
        F.bool_and("week_complete").alias("week_complete"),
    )


def totals_by_department(
    events: DataFrame, categories: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute daily totals per department, grouping unmatched events under a null dept_id.

    Events are pre-aggregated by category, so a hot category contributes only one row per date
    to the join. Department names are joined last, after aggregating by date and department.
    """
    subtotals = (
        deduplicate_events(events)
        .groupBy("dt", "category")
        .agg(F.count("*").alias("cnt"), partial_sum("amount").alias("subtotal"))
    )
    department_lookup = lookup_join(
        categories.select("category", "dept_id"),
        departments.select("dept_id"),
        ["dept_id"],
    )
    totals = (
        subtotals.join(department_lookup, "category", "left")
        .groupBy("dt", "dept_id")
        .agg(
            F.sum("cnt").alias("cnt"), finalize_partial_sums("subtotal").alias("total")
        )
    )
    enriched = totals.join(departments, "dept_id", "left")
    return enriched.select(as_run_date(), "dept_id", "dept_name", "cnt", "total")


def raw_totals_by_department(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Count rows and sum amounts per dept_id without deduplication, pre-aggregating by category."""
    partial_aggs = F.count("*").alias("cnt"), partial_sum("amount").alias("subtotal")
    subtotals = events.groupBy("category").agg(*partial_aggs)
    enriched = subtotals.join(
        categories.select("category", "dept_id"), "category", "left"
    )
    final_aggs = F.sum("cnt").alias("cnt"), finalize_partial_sums("subtotal").alias(
        "total"
    )
    return enriched.groupBy("dept_id").agg(*final_aggs)


def category_statistics(events: DataFrame) -> DataFrame:
    """Compute exact event and distinct ID counts, median and p99 per category across all dates."""
    deduplicated = deduplicate_events(events)
    amount_counts = deduplicated.groupBy("category", "amount").count()
    id_counts = deduplicated.groupBy("category").agg(
        F.count_distinct("event_id").alias("n_ids")
    )
    # Materialize both aggregates in one job so they reuse the deduplication shuffle.
    counts = materialize(amount_counts.unionByName(id_counts, allowMissingColumns=True))
    return exact_quantiles(
        counts,
        ["category"],
        {"amount": {"median_amount": 0.5, "p99_amount": 0.99}},
        [F.sum("count").alias("cnt"), F.sum("n_ids").alias("n_ids")],
        frequency="count",
    )
