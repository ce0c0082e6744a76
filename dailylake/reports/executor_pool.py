"""Hourly executor usage across all applications."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailylake.operators.joins import lookup_join
from dailylake.scratch import materialize
from dailylake.sources import event_logs as logs

_HOUR_MS = 3_600_000


def executor_lifetimes(lines: DataFrame) -> DataFrame:
    """Return each executor's log_name and its ``start`` and ``end`` in epoch milliseconds.

    If an executor was never removed, ``end`` falls back to the application end time, then to the
    log's last task finish time. Executors without an end after their start are dropped.
    """
    event_types = [
        logs.EXECUTOR_ADDED,
        logs.EXECUTOR_REMOVED,
        logs.APPLICATION_END,
        logs.TASK_END,
    ]
    events = logs.parse_lines(
        lines, ["timestamp", "named_executor_id", "finished_at"], event_types
    )

    def event_time(event_type: str, field: str = "timestamp") -> Column:
        return F.when(F.col("event") == event_type, F.col(field))

    executor = F.when(
        F.col("event").isin(event_types[:2]), F.col("named_executor_id")
    ).alias("executor")
    log_end = F.max(event_time(logs.APPLICATION_END)), F.max(
        event_time(logs.TASK_END, "finished_at")
    )
    times = events.groupBy("log_name", executor).agg(
        F.min(event_time(logs.EXECUTOR_ADDED)).alias("start"),
        F.max(event_time(logs.EXECUTOR_REMOVED)).alias("removed_at"),
        F.coalesce(*log_end).alias("log_end"),
    )
    times = materialize(times)
    is_executor = F.col("executor").isNotNull()
    log_ends = times.filter(~is_executor).select("log_name", "log_end")
    executors = lookup_join(
        times.filter(is_executor).drop("log_end"), log_ends, ["log_name"], "left"
    )
    lifetimes = executors.select(
        "log_name", "start", F.coalesce("removed_at", "log_end").alias("end")
    )
    return lifetimes.filter(F.col("end") > F.col("start"))


def hourly_usage(lines: DataFrame) -> DataFrame:
    """Report application count, executor time, peak concurrency and idle time per UTC hour.

    The active executor count is a running sum of start and end deltas. The window is partitioned
    by hour (at most one row per millisecond) and seeded with the net change of all prior hours.
    """
    lifetimes = materialize(executor_lifetimes(lines))
    deltas = lifetimes.selectExpr("stack(2, start, 1L, end, -1L) AS (at, change)")
    changes = deltas.groupBy("at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("hour", _to_epoch_hour(F.col("at")))

    first_hour = _to_epoch_hour(F.col("start"))
    last_hour = _to_epoch_hour(F.col("end") - 1)
    hours = lifetimes.agg(
        F.sequence(F.min(first_hour), F.max(last_hour)).alias("hours")
    )
    hours = hours.select(F.explode("hours").alias("hour"))
    # There is only one row per hour, so an unpartitioned window is safe.
    prior_hours_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    net_changes = changes.groupBy("hour").agg(F.sum("change").alias("change"))
    initial_counts = hours.join(net_changes, "hour", "left").select(
        (F.col("hour") * _HOUR_MS).alias("at"),
        F.zeroifnull(F.sum("change").over(prior_hours_window)).alias("change"),
        "hour",
    )

    hour_window = Window.partitionBy("hour").orderBy("at")
    interval_end = F.coalesce(
        F.lead("at").over(hour_window), (F.col("hour") + 1) * _HOUR_MS
    )
    intervals = initial_counts.unionByName(changes).select(
        "hour",
        F.sum("change").over(hour_window).alias("alive"),
        (interval_end - F.col("at")).alias("ms"),
    )
    usage = intervals.groupBy("hour").agg(
        F.sum(F.col("alive") * F.col("ms")).alias("executor_ms"),
        F.max("alive").alias("peak_executors"),
        F.sum(F.when(F.col("alive") == 0, F.col("ms")).otherwise(0)).alias("idle_ms"),
    )
    active_hours = lifetimes.select(
        "log_name", F.explode(F.sequence(first_hour, last_hour)).alias("hour")
    )
    application_counts = active_hours.distinct().groupBy("hour").count()
    return (
        hours.join(usage, "hour")
        .join(application_counts, "hour", "left")
        .select(
            F.expr("timestampadd(HOUR, hour, timestamp_ntz'1970-01-01')").alias(
                "hour_start"
            ),
            F.zeroifnull("count").alias("n_applications"),
            *usage.drop("hour").columns,
        )
    )


def _to_epoch_hour(epoch_ms: Column) -> Column:
    return F.floor(epoch_ms / _HOUR_MS)
