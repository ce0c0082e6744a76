"""Reports on the scheduler's attempt history, which has one row per date, step and attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.operators.intervals import find_overlapping_pairs
from dailylake.operators.quality import MISSING_COLUMNS, NULL_RATE, ZERO_ROWS
from dailylake.operators.quantiles import exact_quantiles
from dailylake.operators.running import MAX_GROUP_ROWS, running
from dailylake.plans.outcomes import NO_INPUT

# Steps of the daily pipeline, in execution order.
STEPS = ["ingest_check", "aggregate", "validate_dq", "publish"]
# Log line substrings used to classify failures; the first match in list order is used.
FAILURE_REASONS = [NO_INPUT, MISSING_COLUMNS, ZERO_ROWS, NULL_RATE]

_RUN_KEYS = ["dataset", "run_date"]


def retry_statistics(
    attempts: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Summarize failures, retries, successful retries and durations per dataset and step."""
    seconds = _to_seconds(F.col("ended_at") - F.col("started_at"))
    is_retry = F.col("try_number") > 1
    failed_seconds = F.sum(F.when(_has_outcome("failed"), seconds)).cast("double")
    return exact_quantiles(
        attempts.withColumn(
            "success_seconds", F.when(_has_outcome("success"), seconds.cast("double"))
        ),
        ["dataset", "step_name"],
        {"success_seconds": {"median_success_seconds": 0.5}},
        [
            F.count("*").alias("n_attempts"),
            F.count_if(_has_outcome("failed")).alias("n_failed"),
            F.count_if(is_retry).alias("n_retries"),
            F.count_if(is_retry & _has_outcome("success")).alias("n_recovered"),
            F.zeroifnull(failed_seconds).alias("failed_seconds"),
        ],
        max_group_rows,
    )


def restart_points(attempts: DataFrame) -> DataFrame:
    """Return the last step, failure reason and next step for each unfinished dataset and date."""
    message = F.lower("log_line")
    reason_matches = [
        F.when(message.contains(phrase), phrase) for phrase in FAILURE_REASONS
    ]
    reason = F.when(_has_outcome("failed"), F.coalesce(*reason_matches, F.lit("other")))
    last_attempt = F.max_by(
        F.struct("step_name", "outcome", reason.alias("reason")),
        F.struct("started_at", "attempt_id"),
    )
    latest = (
        attempts.groupBy(*_RUN_KEYS)
        .agg(last_attempt.alias("last"))
        .select(*_RUN_KEYS, "last.*")
    )
    step = F.col("step_name")
    successor = F.get(F.lit(STEPS), F.array_position(F.lit(STEPS), step).cast("int"))
    next_step = F.when(_has_outcome("failed"), step).when(
        _has_outcome("success"), successor
    )
    return latest.filter(~_step_succeeded("publish")).select(
        *_RUN_KEYS,
        step.alias("last_step"),
        "outcome",
        next_step.alias("next_step"),
        "reason",
    )


def publish_timeliness(attempts: DataFrame, deadline_hours: float = 6) -> DataFrame:
    """Report the latency from the end of a logical date to its first publish, per dataset.

    ``n_late`` counts dates published after ``deadline_hours``. ``n_overdue`` counts dates past the
    deadline and still unpublished as of the latest timestamp in ``attempts``.
    ``n_missed`` is their sum.
    """
    day_end = F.date_add("run_date", 1).cast("timestamp_ntz")

    def latency_hours(timestamp: Column) -> Column:
        return _to_seconds(timestamp - day_end).cast("double") / 3600

    published_at = F.min(F.when(_step_succeeded("publish"), F.col("ended_at")))
    as_of = attempts.agg(F.max(F.greatest("started_at", "ended_at"))).scalar()
    # Each dataset has at most one row per calendar day, which bounds the median's memory use.
    dates = attempts.groupBy(*_RUN_KEYS).agg(latency_hours(published_at).alias("hours"))
    dates = dates.withColumn(
        "missed", F.coalesce("hours", latency_hours(as_of)) > deadline_hours
    )
    return dates.groupBy("dataset").agg(
        F.count("*").alias("n_dates"),
        F.count("hours").alias("n_published"),
        F.count_if(F.col("missed") & F.isnotnull("hours")).alias("n_late"),
        F.count_if(F.col("missed") & F.isnull("hours")).alias("n_overdue"),
        F.count_if("missed").alias("n_missed"),
        F.median("hours").alias("median_hours"),
        F.max("hours").alias("max_hours"),
    )


def ungated_publishes(
    attempts: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Find successful publishes that started without their staged rows having passed validation.

    Each date's attempts are ordered on one timeline, and running maxima give the latest
    validation and aggregate attempt as of each publish. This avoids a self-join.
    """
    is_publish = _step_succeeded("publish")
    ended_at = F.col("ended_at")
    is_validation = (F.col("step_name") == "validate_dq") & ended_at.isNotNull()
    is_staging = _step_succeeded("aggregate") & ended_at.isNotNull()
    validation = F.struct(ended_at, "attempt_id", "outcome", "started_at")
    timeline = attempts.filter(is_publish | is_validation | is_staging).select(
        *_RUN_KEYS,
        "attempt_id",
        is_publish.alias("is_publish"),
        F.when(is_publish, F.col("started_at")).otherwise(ended_at).alias("at"),
        F.when(is_validation, validation).alias("validation"),
        F.when(is_staging, ended_at).alias("staged_at"),
    )
    running_aggs = {"validation": F.max, "staged_at": F.max}
    run_states = running(
        timeline,
        _RUN_KEYS,
        ["at", "is_publish", "attempt_id"],
        running_aggs,
        max_group_rows,
    )
    finding = (
        F.when(F.col("validation").isNull(), "never validated")
        .when(F.col("validation.outcome") != "success", "validation failed")
        .when(
            F.col("staged_at") > F.col("validation.started_at"),
            "restaged after validation",
        )
    )
    return run_states.filter(F.col("is_publish") & finding.isNotNull()).select(
        "attempt_id",
        *_RUN_KEYS,
        F.col("validation.attempt_id").alias("validation_id"),
        finding.alias("finding"),
    )


def double_starts(
    attempts: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Find pairs of attempts that ran concurrently for the same dataset and date."""
    intervals = attempts.select(
        *_RUN_KEYS, "attempt_id", "step_name", "started_at", "ended_at"
    )
    pairs = find_overlapping_pairs(
        intervals, _RUN_KEYS, "attempt_id", "started_at", "ended_at", max_group_rows
    )
    # Structs compare field by field, so this orders each pair by attempt_id.
    first = F.least("earlier", "later")
    second = F.greatest("earlier", "later")
    return pairs.select(
        first["attempt_id"].alias("first_id"),
        second["attempt_id"].alias("second_id"),
        *_RUN_KEYS,
        first["step_name"].alias("first_step"),
        second["step_name"].alias("second_step"),
        F.col("later.started_at").alias("overlap_start"),
        F.least("earlier.ended_at", "later.ended_at").alias("overlap_end"),
    )


def _to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18,6)")


def _has_outcome(outcome: str) -> Column:
    return F.col("outcome") == outcome


def _step_succeeded(step: str) -> Column:
    return (F.col("step_name") == step) & _has_outcome("success")
