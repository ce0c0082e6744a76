"""Helpers for populating a test lake and inspecting its files outside Spark."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from dailylake.schemas import DELIVERED_EVENT_SCHEMA, TOTALS_SCHEMA, UPLOAD_SCHEMA
from dailylake.session import create_small_dataframe
from dailylake.sources import partitioned
from dailylake.sources.event_logs import TASK_END, recorded_events
from dailylake.sources.lake import Lake
from tests.rough_tables import HEADER

MONDAY = "2026-06-01"
TUESDAY = "2026-06-02"
WEDNESDAY = "2026-06-03"


def write_raw_csv(
    lake: Lake, day: str, *lines: str, name: str = "a.csv", header: str = HEADER
) -> None:
    """Write a CSV file to the raw directory for ``day``."""
    folder = Path(lake.raw_folder(day))
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(
        "".join(f"{line}\n" for line in (header, *lines)), "utf-8"
    )


def event(day: str, event_id, category, amount, landed: str | None = None) -> tuple:
    """Build a delivered event row; ``landed`` defaults to the start of ``day``."""
    landed_at = datetime.fromisoformat(landed or day)
    return event_id, category, amount, date.fromisoformat(day), "a.csv", landed_at


def make_upload(upload_id: int, day: str, name: str, text: str) -> tuple:
    """Build a row representing an uploaded file."""
    return upload_id, date.fromisoformat(day), name, datetime.fromisoformat(day), text


def make_events_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_small_dataframe(spark, rows, DELIVERED_EVENT_SCHEMA)


def make_uploads_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_small_dataframe(spark, rows, UPLOAD_SCHEMA)


def make_totals_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_small_dataframe(spark, rows, TOTALS_SCHEMA)


def snapshot_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run an action and return its task metrics from the Spark event log."""
    with recorded_events(spark) as log_dir:
        action()
    files = Path(log_dir.removeprefix("file:")).rglob("events_*")
    lines = (line for file in files for line in file.read_text().split("\n"))
    task_ends = (
        json.loads(line) for line in lines if line.startswith(f'{{"Event":"{TASK_END}"')
    )
    return [
        task_end["Task Metrics"] for task_end in task_ends if "Task Metrics" in task_end
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle records written, as reported by Spark."""
    write_metrics = (
        task["Shuffle Write Metrics"] for task in collect_task_metrics(spark, action)
    )
    return sum(metrics["Shuffle Records Written"] for metrics in write_metrics)


@contextmanager
def stop_while_replacing(lake: Lake, day: str) -> Iterator[None]:
    """Simulate a mid-commit crash in the write to curated, after one old file is deleted."""
    original_writer = partitioned.partition_writer

    def make_failing_writer(df: DataFrame, *columns: str):
        writer = original_writer(df, *columns)
        original_save = writer.save

        def save_or_crash(path: str, **options) -> None:
            if path == lake.curated.path:
                min(Path(lake.curated.folder(day)).glob("part-*")).unlink()
                raise SystemExit
            original_save(path, **options)

        writer.save = save_or_crash
        return writer

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(partitioned, "partition_writer", make_failing_writer)
        yield
