"""Whole application runs, from their event logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.operators.joins import lookup_join
from dailylake.operators.quantiles import exact_quantiles
from dailylake.reports.stages import STAGE_KEYS
from dailylake.scratch import materialize
from dailylake.sources import event_logs as logs

_EXPERIMENT_NAME_PATTERN = (
    r"(?s)\A(.+)-agg-salt([0-9]+)-([0-9]{4})([0-9]{2})([0-9]{2})\z"
)
_TASK_TIME_COLUMNS = ["launched_at", "finished_at"]
_EXPERIMENT_KEYS = ["dataset", "run_date"]


def application_outcomes(lines: DataFrame) -> DataFrame:
    """Per log: outcome, duration, failed tasks, lost executors and lines that could not be read."""
    fields = ["timestamp", "app_name", "job_result", "reason", *_TASK_TIME_COLUMNS]
    outcome = (
        F.when(_has_failed_job(), "failed")
        .when(F.count_if(_is_event(logs.APPLICATION_END)) == 0, "unfinished")
        .otherwise("succeeded")
    )
    return (
        logs.parse_lines(lines, fields)
        .groupBy("log_name")
        .agg(
            _first_application_start()["app_name"].alias("app_name"),
            outcome.alias("outcome"),
            _wall_ms().alias("duration_ms"),
            *_task_metrics(),
            F.count_if(_is_event(logs.EXECUTOR_REMOVED)).alias("n_executors_removed"),
            F.count_if("is_broken").alias("n_broken_lines"),
        )
    )


def executor_activity(lines: DataFrame) -> DataFrame:
    """Per log and executor: its tasks, the time they took and wasted, and whether it was lost.

    ``lifetime_ms`` is known only for an executor that was both added and removed.
    """
    fields = [
        "timestamp",
        "named_executor_id",
        "executor_id",
        "reason",
        *_TASK_TIME_COLUMNS,
    ]
    kinds = [logs.EXECUTOR_ADDED, logs.EXECUTOR_REMOVED, logs.TASK_END]
    executor = F.coalesce("executor_id", "named_executor_id")
    added_at = F.min(F.when(_is_event(logs.EXECUTOR_ADDED), F.col("timestamp")))
    removed_at = F.max(F.when(_is_event(logs.EXECUTOR_REMOVED), F.col("timestamp")))
    return (
        logs.parse_lines(lines, fields, kinds)
        .filter(executor.isNotNull())
        .groupBy("log_name", executor.alias("executor_id"))
        .agg(
            *_task_metrics(),
            _total_task_ms(_is_event(logs.TASK_END)).alias("busy_ms"),
            F.bool_or(_is_event(logs.EXECUTOR_REMOVED)).alias("removed"),
            (removed_at - added_at).alias("lifetime_ms"),
        )
    )


def salt_experiments(lines: DataFrame) -> DataFrame:
    """The latest finished run per dataset, date and salt, beside the unsalted one.

    Runs are recognised by the application name ``DATASET-agg-saltN-YYYYMMDD``. Only their
    task lines are parsed.
    """
    runs = materialize(_get_latest_salt_runs(lines))
    tasks = logs.get_successful_tasks(
        lookup_join(lines, runs.select("log_name"), ["log_name"])
    )
    stages = exact_quantiles(
        materialize(tasks),
        STAGE_KEYS,
        {"duration_ms": {"median_ms": 0.5}},
        [F.max("duration_ms").alias("max_ms")],
    )
    worst = F.max(F.try_divide("max_ms", "median_ms")).alias("worst_ratio")
    baselines = runs.filter(F.col("salt") == 1).select(
        *_EXPERIMENT_KEYS, F.col("wall_ms").alias("baseline_ms")
    )
    return (
        runs.join(stages.groupBy("log_name").agg(worst), "log_name", "left")
        .join(baselines, _EXPERIMENT_KEYS, "left")
        .withColumn("speedup", F.try_divide("baseline_ms", "wall_ms"))
        .select(
            *_EXPERIMENT_KEYS, "salt", "log_name", "wall_ms", "worst_ratio", "speedup"
        )
    )


def _get_latest_salt_runs(lines: DataFrame) -> DataFrame:
    kinds = [logs.APPLICATION_START, logs.APPLICATION_END, logs.JOB_END]
    events = logs.parse_lines(lines, ["timestamp", "app_name", "job_result"], kinds)
    is_complete = F.col("app_name").isNotNull() & F.col("timestamp").isNotNull()
    runs = (
        events.filter(~_is_event(logs.APPLICATION_START) | is_complete)
        .groupBy("log_name")
        .agg(
            _first_application_start().alias("start"),
            _wall_ms().alias("wall_ms"),
            _has_failed_job().alias("failed"),
        )
    )
    dataset, salt, *day = (
        F.regexp_extract("start.app_name", _EXPERIMENT_NAME_PATTERN, group)
        for group in range(1, 6)
    )
    finished = runs.filter(F.col("wall_ms").isNotNull() & ~F.col("failed")).select(
        dataset.alias("dataset"),
        F.concat_ws("-", *day).alias("run_date"),
        salt.try_cast("int").alias("salt"),
        F.struct("start.timestamp", "log_name", "wall_ms").alias("run"),
    )
    latest = (
        finished.filter(F.col("salt").isNotNull())
        .groupBy(*_EXPERIMENT_KEYS, "salt")
        .agg(F.max("run").alias("run"))
    )
    return latest.select(*_EXPERIMENT_KEYS, "salt", "run.log_name", "run.wall_ms")


def _is_event(kind: str) -> Column:
    return F.col("event") == kind


def _first_application_start() -> Column:
    start = F.struct("line_no", "app_name", "timestamp")
    return F.min(F.when(_is_event(logs.APPLICATION_START), start))


def _wall_ms() -> Column:
    last_end = F.max(F.when(_is_event(logs.APPLICATION_END), F.col("timestamp")))
    return last_end - _first_application_start()["timestamp"]


def _has_failed_job() -> Column:
    return (
        F.count_if(_is_event(logs.JOB_END) & (F.col("job_result") == "JobFailed")) > 0
    )


def _total_task_ms(chosen: Column) -> Column:
    return F.zeroifnull(
        F.sum(F.when(chosen, F.col("finished_at") - F.col("launched_at")))
    )


def _task_metrics() -> list[Column]:
    has_failed = _is_event(logs.TASK_END) & (F.col("reason") != "Success")
    return [
        F.count_if(_is_event(logs.TASK_END)).alias("n_tasks"),
        F.count_if(has_failed).alias("n_failed_tasks"),
        _total_task_ms(has_failed).alias("wasted_ms"),
    ]
