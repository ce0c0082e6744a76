"""CLI command handlers. The first line of each docstring is the command's help text."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.filesystem import MIB
from dailylake.operators import anomalies, compare, dedup, quality, sketches, skew
from dailylake.plans import (
    compaction,
    csv_export,
    csv_ingest,
    daily,
    reconciliation,
    rule_checks,
    skew_trials,
    upsert,
    variants,
)
from dailylake.plans.outcomes import (
    NO_INPUT,
    Outcome,
    merge_outcomes,
    get_passing_dates,
)
from dailylake.plans.word_count import count_words
from dailylake.queries import all_queries
from dailylake.reports import applications, attempts, executor_pool, listing, stages
from dailylake.schemas import (
    DATED_EVENT_SCHEMA,
    DELIVERED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    JOB_ATTEMPT_SCHEMA,
    LOG_LINE_SCHEMA,
    UPLOAD_SCHEMA,
)
from dailylake.sources import raw
from dailylake.sources.event_logs import read_log_lines, recorded_events
from dailylake.sources.lake import Lake
from dailylake.sources.synthetic import generate_skewed_events
from dailylake.sources.tables import read_validated_parquet
from dailylake.streaming import exactly_once, monitors, totals, uploads
from dailylake.streaming.feeds import read_parquet_stream

DEDUP_STRATEGIES = {
    "id": daily.stage,
    "cleansed-id": variants.stage_cleansed,
    "whole-row": variants.stage_without_key,
}
CSV_JOBS = {
    "compact": csv_ingest.compact,
    "quarantine": csv_ingest.separate,
    "stage-by-name": csv_ingest.stage_by_name,
}
RAW_PROFILES = {
    "columns": partial(quality.column_profile, columns=EVENT_SCHEMA.names),
    "duplicates": dedup.duplicate_accounting,
    "cross-date": dedup.ids_on_several_dates,
    "volumes": anomalies.volume_flags,
    "amounts": sketches.amount_distribution,
    "key-skew": partial(skew.key_profile, key_columns=["category", "event_id"]),
    "salts": skew.choose_salts,
}
LAKE_AUDITS = {
    "pending": listing.dates_to_run,
    "gaps": listing.missing_input,
    "markers": listing.marker_findings,
    "file-sizes": listing.file_size_advice,
    "removable": listing.removable_objects,
}
ATTEMPT_REPORTS = {
    "retries": attempts.retry_statistics,
    "restarts": attempts.restart_points,
    "delays": attempts.publish_timeliness,
    "ungated": attempts.ungated_publishes,
    "overlaps": attempts.double_starts,
}
LOG_REPORTS = {
    "task-skew": stages.stage_skew,
    "stragglers": stages.stragglers,
    "partitions": stages.partition_advice,
    "critical-path": stages.critical_paths,
    "applications": applications.application_outcomes,
    "executors": applications.executor_activity,
    "pool": executor_pool.hourly_usage,
    "labels": stages.labelled_stages,
    "salt-runs": applications.salt_experiments,
}
STREAMS = {
    "totals": (totals.keep_staged, DELIVERED_EVENT_SCHEMA),
    "publish": (totals.keep_published, DELIVERED_EVENT_SCHEMA),
    "unique": (exactly_once.append_new_events, DELIVERED_EVENT_SCHEMA),
    "arrivals": (monitors.monitor_arrivals, DELIVERED_EVENT_SCHEMA),
    "uploads": (uploads.ingest_uploads, UPLOAD_SCHEMA),
    "stages": (monitors.monitor_stages, LOG_LINE_SCHEMA),
}
_REPORTS_NEEDING_LINE_NUMBERS = {"stragglers", "applications", "salt-runs"}


def land(spark: SparkSession, args: Namespace) -> None:
    """Copy CSV files into the raw partition for a date."""
    raw.land_files(_lake_from_args(spark, args), args.run_date, args.files)


def export(spark: SparkSession, args: Namespace) -> int:
    """Export events from Parquet to CSV, overwriting their raw partitions."""
    lake = _lake_from_args(spark, args)
    dates = csv_export.export(
        lake, read_validated_parquet(spark, args.input, DATED_EVENT_SCHEMA)
    )
    skipped_count = csv_export.unexported_rows_table(lake).read(dates).count()
    print(
        f"exported {len(dates)} dates; {skipped_count} rows with a line break were left out"
    )
    return int(skipped_count > 0)


def generate(spark: SparkSession, args: Namespace) -> int:
    """Write synthetic events with one hot category to the raw partition for a date."""
    lake = _lake_from_args(spark, args)
    if args.run_date in raw.list_raw_dates(lake) and not args.overwrite:
        print(
            f"{lake.raw_folder(args.run_date)} exists; --overwrite replaces what it holds"
        )
        return 1
    events = generate_skewed_events(spark, args.rows, args.hot_fraction, args.num_cold)
    raw.write_raw_events(
        lake, events.withColumn("dt", F.lit(args.run_date).cast("date"))
    )
    return 0


def ingest_check(spark: SparkSession, args: Namespace) -> int:
    """Fail unless every date has a raw file."""
    return _report_outcomes(
        daily.check_input(_lake_from_args(spark, args), args.dates, headers=False)
    )


def aggregate(spark: SparkSession, args: Namespace) -> int:
    """Deduplicate and aggregate raw rows into staging for the given dates."""
    stage_fn = DEDUP_STRATEGIES[args.dedup_by]
    return _report_outcomes(
        daily.stage_raw(_lake_from_args(spark, args), args.dates, args.salt, stage_fn)
    )


def validate(spark: SparkSession, args: Namespace) -> int:
    """Fail unless the staged rows of every date pass the quality gate."""
    return _report_outcomes(
        daily.validate(_lake_from_args(spark, args), args.dates, args.max_null_rate)
    )


def publish(spark: SparkSession, args: Namespace) -> int:
    """Copy staged partitions that pass the quality gate to curated and write success markers."""
    return _report_outcomes(
        daily.publish(_lake_from_args(spark, args), args.dates, args.max_null_rate)
    )


def run(spark: SparkSession, args: Namespace) -> int:
    """Check, aggregate, validate and publish one date or a whole range."""
    lake = _lake_from_args(spark, args)
    dates = daily.unfinished(lake, args.dates) if args.skip_published else args.dates
    stage_fn = DEDUP_STRATEGIES[args.dedup_by]
    return _report_outcomes(
        daily.run(lake, dates, args.salt, args.max_null_rate, stage_fn)
    )


def read(spark: SparkSession, args: Namespace) -> None:
    """Show the published totals for the given dates, as downstream consumers see them."""
    _write_or_show(_lake_from_args(spark, args).published(args.dates), args)


def reconcile(spark: SparkSession, args: Namespace) -> int:
    """Reconcile published totals against the raw files; show differences and fail on a mismatch."""
    lake = _lake_from_args(spark, args)
    input_outcomes = daily.check_input(
        lake, reconciliation.get_published_dates(lake, args.only_dates)
    )
    input_failures = [
        outcome
        for outcome in input_outcomes
        if not outcome.ok and outcome.status != NO_INPUT
    ]
    dates = [
        outcome.run_date for outcome in input_outcomes if outcome not in input_failures
    ]
    result = reconciliation.reconcile(lake, raw.read_raw_events(lake, dates), dates)
    _write_or_show(result.categories, args)
    statuses = sorted(result.dates.select("run_date", "status").collect())
    for run_date, status in statuses:
        print(f"{run_date}: {status}")
    return _report_outcomes(input_failures) or int(
        any(status != reconciliation.MATCH for _, status in statuses)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge or split the files in curated partitions, preserving rows and success markers."""
    size_limits = round(args.min_mib * MIB), round(args.max_mib * MIB)
    for run_date, action, files_before, files_after, _ in compaction.compact(
        _lake_from_args(spark, args), *size_limits
    ):
        print(
            f"{run_date}: {action} (files_before={files_before}, files_after={files_after})"
        )


def diff(spark: SparkSession, args: Namespace) -> None:
    """Show how the staged rows differ from the published ones, on dates that have both."""
    lake = _lake_from_args(spark, args)
    _write_or_show(
        compare.diff_totals(lake.published(args.dates), lake.staging.read(args.dates)),
        args,
    )


def check_rules(spark: SparkSession, args: Namespace) -> int:
    """Run all quality rules on the staged dates, store the results and fail on any violation."""
    results = rule_checks.check_staged(_lake_from_args(spark, args), args.dates)
    _write_or_show(results, args)
    return int(not results.filter(~F.col("passed")).isEmpty())


def profile(spark: SparkSession, args: Namespace) -> int:
    """Profile the raw rows for the given dates: nulls, duplicates, volumes, amounts or skew."""
    lake = _lake_from_args(spark, args)
    input_outcomes = daily.check_input(lake, args.dates)
    events = raw.read_raw_events(lake, get_passing_dates(input_outcomes))
    _write_or_show(RAW_PROFILES[args.report](events), args)
    return _report_outcomes([outcome for outcome in input_outcomes if not outcome.ok])


def convert(spark: SparkSession, args: Namespace) -> int:
    """Compact raw files to Parquet, quarantine their bad lines, or stage them by column name."""
    lake = _lake_from_args(spark, args)
    input_outcomes = daily.check_input(lake, args.dates, headers=False)
    dates = get_passing_dates(input_outcomes)
    CSV_JOBS[args.job](lake, raw.read_raw_feed(lake, dates))
    return _report_outcomes(
        merge_outcomes(
            input_outcomes, csv_ingest.get_incomplete_date_outcomes(lake, dates)
        )
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a Parquet batch into the table that holds one current row per id."""
    upsert.upsert_events(
        _lake_from_args(spark, args),
        read_validated_parquet(spark, args.input, upsert.DELIVERY_SCHEMA),
    )


def skew_experiment(spark: SparkSession, args: Namespace) -> int:
    """Stage a date with and without salting, print timings and task skew, and compare results."""
    lake = _lake_from_args(spark, args)
    if _report_outcomes(daily.check_input(lake, [args.run_date])):
        return 1
    events = raw.read_raw_events(lake, [args.run_date])
    salt_factors = 1, args.salt
    # Warm up first so that startup overhead is excluded from the comparison.
    skew_trials.compare_salts(lake, events, args.run_date, salt_factors)
    with recorded_events(spark) as event_log_dir:
        unsalted, salted = skew_trials.compare_salts(
            lake, events, args.run_date, salt_factors
        )
    skew_ratios = skew_trials.get_max_skew_ratios(
        read_log_lines(spark, event_log_dir, numbered=False)
    )
    for trial in (unsalted, salted):
        row_skew, time_skew = skew_ratios.get(trial.label, (1.0, 1.0))
        skew_summary = (
            f"max/median task: {row_skew:.2f} in rows, {time_skew:.2f} in time"
        )
        print(f"salt {trial.salt}: {trial.seconds:.2f} s, {skew_summary}")
    comparison_df = compare.compare_totals(unsalted.totals, salted.totals)
    results_match = comparison_df.filter(
        "NOT (old_cnt <=> new_cnt AND old_total <=> new_total)"
    ).isEmpty()
    print("the results are identical" if results_match else "the results differ")
    return int(not results_match)


def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the words in a directory of text files."""
    count_words(spark, args.input, args.output)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit all datasets in a lake from its file listing."""
    _write_or_show(
        LAKE_AUDITS[args.report](listing.list_lake(_lake_from_args(spark, args))), args
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """Report on the scheduler's job attempt history, read from a Parquet directory."""
    _write_or_show(
        ATTEMPT_REPORTS[args.report](
            read_validated_parquet(spark, args.input, JOB_ATTEMPT_SCHEMA)
        ),
        args,
    )


def logs(spark: SparkSession, args: Namespace) -> None:
    """Report on a directory of Spark event logs."""
    lines = read_log_lines(
        spark, args.input, numbered=args.report in _REPORTS_NEEDING_LINE_NUMBERS
    )
    _write_or_show(LOG_REPORTS[args.report](lines), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    start_query, schema = STREAMS[args.job]
    stream_df = read_parquet_stream(spark, args.input, schema, args.files_per_batch)
    start_query(
        _lake_from_args(spark, args), stream_df, args.interval
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    _write_or_show(all_queries()[args.name](spark, args.input), args)


def _lake_from_args(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.dataset, args.table, args.tabs_are_data)


def _report_outcomes(outcomes: list[Outcome]) -> int:
    for outcome in outcomes:
        print(outcome)
    return int(not all(outcome.ok for outcome in outcomes))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)
