"""Reports on step attempts in the daily pipeline."""

from pyspark.sql import DataFrame, SparkSession

from dailylake.reports import attempts
from dailylake.sources.tables import load


def retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, retries, recoveries and time lost per dataset and step.

    Retries mask failures when only the final status is monitored. A step whose retries rarely
    succeed has a non-transient fault.
    """
    return attempts.retry_statistics(load(spark, data_dir, "job_attempts"))


RETRY_REPORT_SQL = """
SELECT dataset, step_name, count(*) AS n_attempts,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    count(*) FILTER (try_number > 1) AS n_retries,
    count(*) FILTER (try_number > 1 AND outcome = 'success') AS n_recovered,
    coalesce(sum(took) FILTER (outcome = 'failed'), 0) AS failed_seconds,
    median(took) FILTER (outcome = 'success') AS median_success_seconds
FROM (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS took FROM job_attempts)
GROUP BY dataset, step_name
"""


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last step, failure reason and restart step per incomplete dataset and date.

    The latest attempt determines the restart step: a failed step is retried, a successful step
    advances to the next, and a running step is left to finish.
    """
    return attempts.restart_points(load(spark, data_dir, "job_attempts"))


RESUME_POINTS_SQL = """
WITH latest AS (
    FROM job_attempts QUALIFY row_number() OVER (
        PARTITION BY dataset, run_date ORDER BY started_at DESC, attempt_id DESC) = 1
)
SELECT dataset, run_date, step_name AS last_step, outcome,
    CASE outcome WHEN 'failed' THEN step_name WHEN 'success' THEN CASE step_name
        WHEN 'ingest_check' THEN 'aggregate' WHEN 'aggregate' THEN 'validate_dq' ELSE 'publish' END
    END AS next_step,
    CASE WHEN outcome <> 'failed' THEN NULL
        WHEN log_line ILIKE '%no input%' THEN 'no input'
        WHEN log_line ILIKE '%missing columns%' THEN 'missing columns'
        WHEN log_line ILIKE '%zero rows%' THEN 'zero rows'
        WHEN log_line ILIKE '%null rate%' THEN 'null rate' ELSE 'other' END AS reason
FROM latest WHERE NOT (step_name = 'publish' AND outcome = 'success')
"""


def publish_delays(
    spark: SparkSession, data_dir: str, deadline_hours: float = 6
) -> DataFrame:
    """Report publish latency and the number of missed deadlines per dataset.

    Latency is measured from the midnight that ends a logical date to its first successful publish.
    A date misses the deadline if it is published late or is still unpublished after the deadline.
    """
    return attempts.publish_timeliness(
        load(spark, data_dir, "job_attempts"), deadline_hours
    )


PUBLISH_DELAYS_SQL = """
WITH dates AS (
    SELECT dataset,
        min(ended_at) FILTER (step_name = 'publish' AND outcome = 'success') AS published_at,
        (epoch_us(published_at) - epoch_us(run_date::DATE + 1)) / 3600e6 AS delay,
        (SELECT max(greatest(started_at, ended_at)) FROM job_attempts)
            > run_date::DATE + INTERVAL 30 HOUR AS is_due
    FROM job_attempts GROUP BY dataset, run_date
)
SELECT dataset, count(*) AS n_dates, count(delay) AS n_published,
    count(*) FILTER (delay > 6) AS n_late, count(*) FILTER (is_due AND delay IS NULL) AS n_overdue,
    n_late + n_overdue AS n_missed, median(delay) AS median_hours, max(delay) AS max_hours
FROM dates GROUP BY dataset
"""


def gate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publishes that bypassed the quality gate.

    Steps can be triggered manually in any order. A publish is flagged if no validation finished
    before it, the latest one failed, or staging was rewritten after that validation started.
    """
    return attempts.ungated_publishes(load(spark, data_dir, "job_attempts"))


GATE_ORDER_AUDIT_SQL = """
WITH validated AS (
    SELECT p.attempt_id, p.dataset, p.run_date, p.started_at AS published_at,
        v.attempt_id AS validation_id, v.outcome AS verdict, v.started_at AS validated_at
    FROM job_attempts p LEFT JOIN job_attempts v
        ON v.dataset = p.dataset AND v.run_date = p.run_date AND v.step_name = 'validate_dq'
            AND v.ended_at <= p.started_at
    WHERE p.step_name = 'publish' AND p.outcome = 'success'
    QUALIFY row_number() OVER (
        PARTITION BY p.attempt_id ORDER BY v.ended_at DESC, v.attempt_id DESC) = 1
), findings AS (
    SELECT attempt_id, dataset, run_date, validation_id, CASE
        WHEN validation_id IS NULL THEN 'never validated'
        WHEN verdict <> 'success' THEN 'validation failed'
        WHEN EXISTS (
            FROM job_attempts a
            WHERE a.dataset = validated.dataset AND a.run_date = validated.run_date
                AND a.step_name = 'aggregate' AND a.outcome = 'success'
                AND a.ended_at > validated_at AND a.ended_at <= published_at
        ) THEN 'restaged after validation' END AS finding
    FROM validated
)
SELECT * FROM findings WHERE finding IS NOT NULL
"""


def overlapping_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of attempts that ran concurrently on the same dataset and date.

    Concurrent overwrites of a partition can mix files from both runs, so these dates should be
    republished. An attempt with no end time is treated as still running.
    """
    return attempts.double_starts(load(spark, data_dir, "job_attempts"))


OVERLAPPING_ATTEMPTS_SQL = """
SELECT a.attempt_id AS first_id, b.attempt_id AS second_id, dataset, run_date,
    a.step_name AS first_step, b.step_name AS second_step,
    greatest(a.started_at, b.started_at) AS overlap_start,
    least(a.ended_at, b.ended_at) AS overlap_end
FROM job_attempts a JOIN job_attempts b USING (dataset, run_date)
WHERE a.attempt_id < b.attempt_id AND (overlap_end IS NULL OR overlap_start < overlap_end)
"""
