"""Stage skew and sizing reports from event logs, like the History Server task view across runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.filesystem import MIB
from dailylake.functions.numbers import ceil_div
from dailylake.operators.joins import lookup_join
from dailylake.operators.paths import find_heaviest_paths
from dailylake.operators.quantiles import exact_quantiles
from dailylake.operators.running import MAX_GROUP_ROWS
from dailylake.scratch import materialize
from dailylake.sources.event_logs import (
    JOB_START,
    STAGE_COMPLETED,
    parse_lines,
    get_successful_tasks,
)

STAGE_KEYS = ["log_name", "stage_id", "stage_attempt"]


def stage_skew(lines: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Compare the maximum and median task duration and shuffle records for each stage."""
    stages = exact_quantiles(
        materialize(get_successful_tasks(lines, "shuffle_records")),
        STAGE_KEYS,
        {"duration_ms": {"median_ms": 0.5}, "shuffle_records": {"median_records": 0.5}},
        [
            F.count("*").alias("n_tasks"),
            F.max("duration_ms").alias("max_ms"),
            F.max("shuffle_records").alias("max_records"),
        ],
        max_group_rows,
    )
    return stages.select(
        *STAGE_KEYS,
        "n_tasks",
        "max_ms",
        "median_ms",
        F.try_divide("max_ms", "median_ms").alias("duration_ratio"),
        "max_records",
        "median_records",
        F.try_divide("max_records", "median_records").alias("records_ratio"),
    )


def labelled_stages(lines: DataFrame) -> DataFrame:
    """Return task row count and duration statistics for each stage of a labelled job.

    ``label`` is the job description. Row counts include both shuffle and file input records.
    """
    jobs = parse_lines(lines, ["job_label", "job_stage_ids"], [JOB_START])
    labels = jobs.selectExpr(
        "log_name", "job_label AS label", "explode(job_stage_ids) AS stage_id"
    )
    tasks = get_successful_tasks(lines, "shuffle_records", "input_records")
    stages = exact_quantiles(
        materialize(
            tasks.withColumn("rows", F.col("shuffle_records") + F.col("input_records"))
        ),
        STAGE_KEYS,
        {"rows": {"median_rows": 0.5}, "duration_ms": {"median_ms": 0.5}},
        [
            (F.max("shuffle_records") > 0).alias("reads_shuffle"),
            F.count("*").alias("n_tasks"),
            F.max("rows").alias("max_rows"),
            F.max("duration_ms").alias("max_ms"),
        ],
    )
    ratios = {
        f"{unit}_ratio": F.try_divide(f"max_{unit}", f"median_{unit}")
        for unit in ("rows", "ms")
    }
    return (
        labels.dropna()
        .distinct()
        .join(stages, ["log_name", "stage_id"])
        .withColumns(ratios)
    )


def stragglers(
    lines: DataFrame, factor: float = 3, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return tasks that took more than ``factor`` times their stage's median duration.

    The cause is 'data' if the task also read more than ``factor`` times the median record count.
    Otherwise it is 'other', and the executor host is worth investigating.
    """
    tasks = get_successful_tasks(
        lines, "executor_id", "shuffle_records", "input_records"
    )
    records_read = F.col("shuffle_records") + F.col("input_records")
    tasks = materialize(tasks.withColumn("n_records", records_read))
    quantiles = {
        "duration_ms": {"median_ms": 0.5},
        "n_records": {"median_records": 0.5},
    }
    max_duration = F.max("duration_ms").alias("max_ms")
    medians = exact_quantiles(
        tasks, STAGE_KEYS, quantiles, [max_duration], max_group_rows
    )
    threshold_ms = factor * F.col("median_ms")
    slow_stages = materialize(medians.filter(F.col("max_ms") > threshold_ms))
    cause = F.when(
        F.col("n_records") > factor * F.col("median_records"), "data"
    ).otherwise("other")
    slow_tasks = lookup_join(tasks, slow_stages, STAGE_KEYS).filter(
        F.col("duration_ms") > threshold_ms
    )
    return slow_tasks.select(
        "log_name",
        "line_no",
        "stage_id",
        "stage_attempt",
        "executor_id",
        "duration_ms",
        "median_ms",
        "n_records",
        cause.alias("cause"),
    )


def partition_advice(lines: DataFrame, task_bytes: int = 128 * MIB) -> DataFrame:
    """Suggest a partition count for each shuffle-read stage, targeting ``task_bytes`` per task."""
    tasks = get_successful_tasks(lines, "remote_bytes", "local_bytes", "spilled_bytes")
    shuffle_bytes = F.col("remote_bytes") + F.col("local_bytes")
    stages = tasks.groupBy(*STAGE_KEYS).agg(
        F.count("*").alias("n_tasks"),
        F.sum(shuffle_bytes).alias("shuffle_bytes"),
        F.max(shuffle_bytes).alias("max_task_bytes"),
        F.sum("spilled_bytes").alias("spilled_bytes"),
        ceil_div(F.sum(shuffle_bytes), task_bytes).alias("suggested_partitions"),
    )
    return stages.filter(F.col("shuffle_bytes") > 0)


def critical_paths(lines: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return the critical path to each stage, including time spent on failed attempts."""
    required = ["completed_stage_id", "submitted_at", "completed_at"]
    attempts = parse_lines(lines, [*required, "parent_ids"], [STAGE_COMPLETED]).dropna(
        subset=required
    )
    # Count each attempt's duration only on its first exploded row; deduplicate parents per stage.
    edges = attempts.select(
        F.col("log_name").alias("graph"),
        F.col("completed_stage_id").alias("node"),
        (F.col("completed_at") - F.col("submitted_at")).alias("ms"),
        F.posexplode_outer("parent_ids").alias("place", "parent"),
    )
    stages = edges.groupBy("graph", "node").agg(
        F.sum(F.when(F.zeroifnull("place") == 0, F.col("ms"))).alias("weight"),
        F.collect_set("parent").alias("parents"),
    )
    return find_heaviest_paths(stages, max_group_rows).toDF(
        "log_name", "stage_id", "stage_ms", "critical_parent", "path_ms", "path_stages"
    )
