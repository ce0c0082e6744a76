"""Skew, sizing and outcomes of past Spark applications, from their event logs."""

from pyspark.sql import DataFrame, SparkSession

from dailylake.queries import sql_parts as sql
from dailylake.reports import applications, executor_pool, stages
from dailylake.sources.tables import load


def task_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stage's maximum task duration and record count with the medians.

    A stage ends with its slowest task. If both ratios are high, a hot key is the cause; if only
    the duration ratio is high, check the executors. Only successful tasks are included.
    """
    return stages.stage_skew(load(spark, data_dir, "event_log_lines"))


TASK_SKEW_PROFILE_SQL = f"""
WITH {sql.LOG_EVENTS_AND_TASKS}
SELECT log_name, stage_id, stage_attempt, count(*) AS n_tasks,
    max(duration_ms) AS max_ms, median(duration_ms) AS median_ms,
    max_ms / nullif(median_ms, 0) AS duration_ratio,
    max(shuffle_records) AS max_records, median(shuffle_records) AS median_records,
    max_records / nullif(median_records, 0) AS records_ratio
FROM tasks GROUP BY log_name, stage_id, stage_attempt
"""


def straggler_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List straggler tasks and whether data skew caused them.

    A straggler takes over three times its stage's median duration. The cause 'data' calls for
    skew mitigation, and 'other' for checking the executor.
    """
    return stages.stragglers(load(spark, data_dir, "event_log_lines"))


STRAGGLER_TASKS_SQL = f"""
WITH {sql.LOG_EVENTS_AND_TASKS}
SELECT log_name, line_no, stage_id, stage_attempt, executor_id, duration_ms,
    median(duration_ms) OVER stage AS median_ms, shuffle_records + input_records AS n_records,
    if(n_records > 3 * median(n_records) OVER stage, 'data', 'other') AS cause
FROM tasks WINDOW stage AS (PARTITION BY log_name, stage_id, stage_attempt)
QUALIFY duration_ms > 3 * median_ms
"""


def shuffle_partition_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a partition count for each shuffle stage and report its spilled bytes.

    The recommendation targets 128 MiB per task. If the largest task is heavily skewed, more
    partitions will not help it.
    """
    return stages.partition_advice(load(spark, data_dir, "event_log_lines"))


SHUFFLE_PARTITION_ADVICE_SQL = f"""
WITH {sql.LOG_EVENTS_AND_TASKS}
SELECT log_name, stage_id, stage_attempt, count(*) AS n_tasks,
    sum(shuffled)::BIGINT AS shuffle_bytes, max(shuffled) AS max_task_bytes,
    sum(spilled)::BIGINT AS spilled_bytes,
    ceil(shuffle_bytes / 2 ^ 27)::BIGINT AS suggested_partitions
FROM tasks GROUP BY log_name, stage_id, stage_attempt HAVING shuffle_bytes > 0
"""


def stage_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the critical path (the slowest dependency chain) leading to each stage.

    Stages off that path run in parallel with it, so speeding them up gains nothing. Follow
    ``critical_parent`` back from a log's maximum ``path_ms`` to find the bottleneck stages.
    """
    return stages.critical_paths(load(spark, data_dir, "event_log_lines"))


def application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcome, duration, failed tasks and removed executors of each application.

    A run can succeed and still waste a lot of work. Truncated logs are parsed as far as possible,
    and their run is reported as 'unfinished'.
    """
    return applications.application_outcomes(load(spark, data_dir, "event_log_lines"))


APPLICATION_SUMMARY_SQL = f"""
WITH {sql.LOG_EVENTS_AND_TASKS}
SELECT log_name, first(app_name ORDER BY line_no) FILTER (kind = 'ApplicationStart') AS app_name,
    CASE WHEN count(*) FILTER (kind = 'JobEnd' AND job_result = 'JobFailed') > 0 THEN 'failed'
        WHEN count(*) FILTER (kind = 'ApplicationEnd') = 0 THEN 'unfinished'
        ELSE 'succeeded' END AS outcome,
    max(happened_at) FILTER (kind = 'ApplicationEnd')
        - first(happened_at ORDER BY line_no) FILTER (kind = 'ApplicationStart') AS duration_ms,
    count(*) FILTER (kind = 'TaskEnd') AS n_tasks,
    count(*) FILTER (kind = 'TaskEnd' AND reason <> 'Success') AS n_failed_tasks,
    coalesce(sum(duration_ms) FILTER (kind = 'TaskEnd' AND reason <> 'Success'), 0)::BIGINT
        AS wasted_ms,
    count(*) FILTER (kind = 'ExecutorRemoved') AS n_executors_removed,
    count(*) FILTER (is_broken) AS n_broken_lines
FROM log_events GROUP BY log_name
"""


def executor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity per run and executor, to measure work lost on preemptible machines."""
    return applications.executor_activity(load(spark, data_dir, "event_log_lines"))


EXECUTOR_REPORT_SQL = f"""
WITH {sql.LOG_EVENTS_AND_TASKS}
SELECT log_name, coalesce(executor_id, named_executor_id) AS executor_id,
    count(*) FILTER (kind = 'TaskEnd') AS n_tasks,
    count(*) FILTER (kind = 'TaskEnd' AND reason <> 'Success') AS n_failed_tasks,
    coalesce(sum(duration_ms) FILTER (kind = 'TaskEnd' AND reason <> 'Success'), 0)::BIGINT
        AS wasted_ms,
    coalesce(sum(duration_ms) FILTER (kind = 'TaskEnd'), 0)::BIGINT AS busy_ms,
    bool_or(kind = 'ExecutorRemoved') AS removed,
    max(happened_at) FILTER (kind = 'ExecutorRemoved')
        - min(happened_at) FILTER (kind = 'ExecutorAdded') AS lifetime_ms
FROM log_events
WHERE kind IN ('TaskEnd', 'ExecutorAdded', 'ExecutorRemoved')
    AND coalesce(executor_id, named_executor_id) IS NOT NULL
GROUP BY 1, 2
"""


def executor_pool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report executor usage across all applications for each UTC hour.

    The peak shows how large a shared pool must be, and the idle time when it can scale to zero.
    Hours with no executors are included if they fall between the first and last active hour.
    """
    return executor_pool.hourly_usage(load(spark, data_dir, "event_log_lines"))


EXECUTOR_POOL_USAGE_SQL = f"""
WITH {sql.LOG_EVENTS_AND_TASKS}, logs AS (
    SELECT log_name, coalesce(max(happened_at) FILTER (kind = 'ApplicationEnd'),
        max(finished_at) FILTER (kind = 'TaskEnd')) AS log_end
    FROM log_events GROUP BY log_name
), lives AS (
    SELECT log_name, min(happened_at) FILTER (kind = 'ExecutorAdded') AS born,
        coalesce(max(happened_at) FILTER (kind = 'ExecutorRemoved'), any_value(log_end)) AS gone
    FROM log_events JOIN logs USING (log_name) WHERE named_executor_id IS NOT NULL
    GROUP BY log_name, named_executor_id HAVING gone > born
), hours AS (
    SELECT 3600000 * unnest(generate_series(
        floor(min(born) / 3600000)::BIGINT, floor((max(gone) - 1) / 3600000)::BIGINT)) AS hour
    FROM lives
), stretches AS (
    SELECT floor(since / 3600000)::BIGINT * 3600000 AS hour, since,
        least(lead(since) OVER (ORDER BY since), hour + 3600000) - since AS ms
    FROM (SELECT hour AS since FROM hours UNION SELECT unnest([born, gone]) FROM lives)
), counted AS (
    SELECT hour, ms, count(born) AS alive, list(log_name) AS applications
    FROM stretches JOIN hours USING (hour) LEFT JOIN lives ON born <= since AND since < gone
    GROUP BY hour, since, ms
)
SELECT epoch_ms(hour) AS hour_start,
    len(list_distinct(flatten(list(applications)))) AS n_applications,
    sum(alive * ms)::BIGINT AS executor_ms, max(alive) AS peak_executors,
    sum(if(alive = 0, ms, 0))::BIGINT AS idle_ms
FROM counted GROUP BY hour
"""


def salt_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each salted run's wall-clock time and worst task skew with its unsalted baseline.

    Evaluates a skew experiment from the event logs of ``aggregate`` runs with different salt
    factors. A speedup above 1 means that salting made the run faster.
    """
    return applications.salt_experiments(load(spark, data_dir, "event_log_lines"))


SALT_RUN_COMPARISON_SQL = rf"""
WITH {sql.LOG_EVENTS_AND_TASKS}, starts AS (
    SELECT log_name, happened_at AS began, regexp_extract(
        app_name, '^(.+)-agg-salt(\d+)-(\d\d\d\d)(\d\d)(\d\d)$',
        ['dataset', 'salt', 'y', 'm', 'd']) AS parts
    FROM log_events
    WHERE kind = 'ApplicationStart' AND app_name IS NOT NULL AND happened_at IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY log_name)
), ends AS (
    SELECT log_name, max(happened_at) AS ended FROM log_events
    WHERE kind = 'ApplicationEnd' AND happened_at IS NOT NULL GROUP BY log_name
), runs AS (
    SELECT parts.dataset AS dataset, concat_ws('-', parts.y, parts.m, parts.d) AS run_date,
        parts.salt::INT AS salt, log_name, ended - began AS wall_ms
    FROM starts JOIN ends USING (log_name)
    WHERE parts.salt <> '' AND log_name NOT IN (
        SELECT log_name FROM log_events WHERE kind = 'JobEnd' AND job_result = 'JobFailed')
    QUALIFY row_number() OVER (
        PARTITION BY dataset, run_date, salt ORDER BY began DESC, log_name DESC) = 1
), ratios AS (
    SELECT log_name, max(duration_ms) / nullif(median(duration_ms), 0) AS ratio
    FROM tasks GROUP BY log_name, stage_id, stage_attempt
)
SELECT *, (SELECT max(ratio) FROM ratios WHERE ratios.log_name = runs.log_name) AS worst_ratio,
    max(wall_ms) FILTER (salt = 1) OVER (PARTITION BY dataset, run_date) / nullif(wall_ms, 0)
        AS speedup
FROM runs
"""
