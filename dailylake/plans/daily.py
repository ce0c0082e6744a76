"""Daily batch: check input, aggregate into staging, validate, publish and write success markers.

Each step processes a list of logical dates in the same Spark jobs, so a one-year backfill needs
no more jobs than a single day. A date that fails a step is reported and skipped in later steps;
its curated data is unchanged and other dates continue. Every step is idempotent.

Runs with overlapping dates are serialized, so concurrent runs cannot mix their rows or modify
data that another run has validated.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.dates import date_filter
from dailylake.functions.text import is_hidden
from dailylake.operators import quality
from dailylake.operators.aggregate import daily_totals
from dailylake.operators.compare import summarize_by_date
from dailylake.plans.outcomes import (
    HEADER_DRIFT,
    NESTED_FOLDER,
    NO_INPUT,
    PUBLISHED,
    STAGED,
    UNREADABLE,
    Outcome,
    as_published,
    merge_outcomes,
    get_passing_dates,
    run_step,
)
from dailylake.schemas import TOTALS_SCHEMA
from dailylake.session import scoped_settings
from dailylake.sources.lake import Lake
from dailylake.sources.objects import list_objects, read_parquet_column_names
from dailylake.sources.raw import (
    SCAN_SETTINGS,
    DateInput,
    inspect_dates,
    read_raw_events,
)

# Signature of :func:`stage` and its variants for feeds that need custom handling.
StagingFunction = Callable[[Lake, DataFrame, list[str], int], None]


def check_input(lake: Lake, dates: list[str], headers: bool = True) -> list[Outcome]:
    """Check that each date has a non-hidden raw file and, if ``headers`` is set, no header drift.

    A non-hidden subfolder fails the date because it is ambiguous whether to include its files.
    """
    return run_step(
        partial(_evaluate_input_checks, lake, inspect_dates(lake, dates), headers),
        dates,
    )


def stage(lake: Lake, events: DataFrame, dates: list[str], salt: int = 1) -> None:
    """Deduplicate and aggregate the events for ``dates``, then write the totals to staging."""
    stage_totals(lake, daily_totals(events.filter(date_filter(dates)), salt), dates)


def stage_totals(lake: Lake, totals: DataFrame, dates: list[str]) -> None:
    """Overwrite the staging partitions for ``dates``, which must cover every date in ``totals``.

    Dates with no rows are cleared, so stale rows from an earlier run cannot pass the quality gate.
    """
    with lake.claim(dates):
        lake.staging.replace(totals, dates)


def stage_raw(
    lake: Lake, dates: list[str], salt: int = 1, stage_fn: StagingFunction = stage
) -> list[Outcome]:
    """Stage the dates whose raw CSV files pass :func:`check_input`."""

    def stage_files(valid_dates: list[str]) -> list[Outcome]:
        with scoped_settings(lake.spark, SCAN_SETTINGS):
            stage_fn(
                lake,
                read_raw_events(lake, valid_dates, inputs=inputs),
                valid_dates,
                salt,
            )
        return [Outcome(day, STAGED, lake.staging.folder(day)) for day in valid_dates]

    with lake.claim(dates):
        inputs = inspect_dates(lake, dates)
        input_outcomes = run_step(
            partial(_evaluate_input_checks, lake, inputs, True), dates
        )
        return merge_outcomes(
            input_outcomes, run_step(stage_files, get_passing_dates(input_outcomes))
        )


def validate(lake: Lake, dates: list[str], max_null_rate: float = 0.0) -> list[Outcome]:
    """Validate each date's staged rows against the quality gate."""
    return run_step(partial(_evaluate_quality_gate, lake, max_null_rate), dates)


def publish(lake: Lake, dates: list[str], max_null_rate: float = 0.0) -> list[Outcome]:
    """Validate staged dates, copy those that pass to curated, then write their success markers.

    Validation always runs, so no date can bypass the quality gate. A date's marker is removed
    before any old files are deleted and is restored only after all new files are written.
    """
    with lake.claim(dates):
        outcomes = validate(lake, dates, max_null_rate)
        if valid_dates := get_passing_dates(outcomes):
            lake.curated.replace(
                lake.staging.read(valid_dates), valid_dates, balance=False
            )
            # Prevent an interrupted compaction from restoring stale rows when it resumes.
            for draft in lake.drafts():
                draft.unmark(valid_dates)
            lake.curated.mark(valid_dates)
    return as_published(outcomes)


def run_from_totals(
    lake: Lake, totals: DataFrame, dates: list[str], max_null_rate: float = 0.0
) -> list[Outcome]:
    """Stage, validate and publish precomputed totals for the given dates."""
    if not dates:
        return []
    with lake.claim(dates):
        stage_totals(lake, totals, dates)
        return publish(lake, dates, max_null_rate)


def run_from_events(
    lake: Lake,
    events: DataFrame,
    dates: list[str],
    salt: int = 1,
    max_null_rate: float = 0.0,
) -> list[Outcome]:
    """Stage, validate and publish the given dates from typed events."""
    return run_from_totals(
        lake,
        daily_totals(events.filter(date_filter(dates)), salt),
        dates,
        max_null_rate,
    )


def run(
    lake: Lake,
    dates: list[str],
    salt: int = 1,
    max_null_rate: float = 0.0,
    stage_fn: StagingFunction = stage,
) -> list[Outcome]:
    """Run the full pipeline from raw CSV files to curated for the given dates."""
    with lake.claim(dates):
        staging_outcomes = stage_raw(lake, dates, salt, stage_fn)
        return merge_outcomes(
            staging_outcomes,
            publish(lake, get_passing_dates(staging_outcomes), max_null_rate),
        )


def unfinished(lake: Lake, dates: list[str]) -> list[str]:
    """Return the dates without a success marker: not started, failed or partially written."""
    return sorted(set(dates).difference(lake.curated.marked()))


def status_report(lake: Lake, statuses: DataFrame) -> DataFrame:
    """Return each run_date and status, with curated metrics where the status is published."""
    metrics = summarize_by_date(lake.published()).withColumn("status", F.lit(PUBLISHED))
    report = statuses.join(metrics, ["run_date", "status"], "left")
    return report.select("run_date", "status", "n_categories", "n_events", "total")


def _evaluate_input_checks(
    lake: Lake, inputs: dict[str, DateInput], headers: bool, dates: list[str]
) -> list[Outcome]:
    def evaluate_date(day: str) -> Outcome:
        date_input = inputs.get(day)
        folder = lake.raw_folder(day)
        if not date_input:
            return Outcome(day, NO_INPUT, f"no file in {folder}")
        if date_input.subfolder:
            return Outcome(day, NESTED_FOLDER, f"{folder}/{date_input.subfolder}")
        if date_input.problem:
            return Outcome(day, UNREADABLE, date_input.problem)
        if headers and date_input.drifted_file:
            return Outcome(
                day, HEADER_DRIFT, f"first in {folder}/{date_input.drifted_file}"
            )
        return Outcome(
            day,
            quality.PASSED,
            f"n_files={date_input.n_files}, n_bytes={date_input.n_bytes}",
        )

    return [evaluate_date(day) for day in dates]


def _evaluate_quality_gate(
    lake: Lake, max_null_rate: float, dates: list[str]
) -> list[Outcome]:
    gate_results = quality.gate(lake.staging.read(dates), max_null_rate)
    results_by_date = {result.run_date: result for result in gate_results.collect()}
    null_column_dates = [
        day for day, result in results_by_date.items() if result.has_null_column
    ]
    missing_columns = (
        _find_missing_staged_columns(lake, null_column_dates)
        if null_column_dates
        else {}
    )

    def evaluate_date(day: str) -> Outcome:
        if (result := results_by_date.get(day)) is None:
            return Outcome(
                day, quality.ZERO_ROWS, f"none in {lake.staging.folder(day)}", 0
            )
        status = result.verdict
        detail = f"n_rows={result.n_rows}, null_rate={result.null_rate}"
        if day in missing_columns:
            status = quality.MISSING_COLUMNS
            detail = ", ".join(sorted(missing_columns[day]))
        return Outcome(day, status, detail, result.n_rows, result.null_rate)

    return [evaluate_date(day) for day in dates]


def _find_missing_staged_columns(lake: Lake, dates: list[str]) -> dict[str, list[str]]:
    """Return the columns missing from any staged file's Parquet footer, keyed by date."""
    root = lake.staging.path
    path = F.col("object_path")
    objects = list_objects(lake.spark, root, [f"run_date={day}" for day in dates])
    files = objects.filter(
        (F.col("size_bytes") > 0) & ~is_hidden(F.substring_index(path, "/", -1))
    )
    expected_columns = F.lit(
        [name for name in TOTALS_SCHEMA.names if name != "run_date"]
    )
    missing_columns = read_parquet_column_names(files, root).select(
        F.regexp_extract(path, "^run_date=([^/]+)", 1).alias("run_date"),
        F.explode(
            F.array_except(expected_columns, F.transform("columns", F.lower))
        ).alias("name"),
    )
    return dict(
        missing_columns.groupBy("run_date").agg(F.collect_set("name")).collect()
    )
