"""Rewrite curated partitions with too many or oversized files, preserving rows and success markers.

New files are first written to a draft outside the table. A success marker on a draft partition
means the draft is complete and the curated partition may be partially written, so a run that finds
one finishes that commit before doing anything else. Publishing a date clears its draft markers.
"""

from typing import NamedTuple

from pyspark.sql import functions as F

from dailylake.filesystem import MIB, Folder
from dailylake.plans.file_sizing import file_statistics, write_sized_files
from dailylake.reports.listing import KEEP, choose_compaction_action
from dailylake.schemas import BIGINT, BOOLEAN, STRING, build_schema
from dailylake.session import scoped_settings
from dailylake.sources.lake import Lake
from dailylake.sources.partitioned import PartitionedTable

COMPACTION_RESULT_SCHEMA = build_schema(
    run_date=STRING,
    action=STRING,
    files_before=BIGINT,
    files_after=BIGINT,
    marked=BOOLEAN,
)

_WAS_MARKED = "_WAS_MARKED"
# Read exactly one whole file per task.
_ONE_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


class CompactionResult(NamedTuple):
    """Compaction result for one date; ``action`` is 'merge', 'split' or 'keep'."""

    run_date: str
    action: str
    files_before: int
    files_after: int
    marked: bool


class _PartitionFileStats(NamedTuple):
    n_files: int
    n_bytes: int
    action: str


def compact(
    lake: Lake, min_file_bytes: int = 128 * MIB, max_file_bytes: int = 256 * MIB
) -> list[CompactionResult]:
    """Compact all curated partitions, with or without a success marker, to the target file size range.

    Partitions that meet the target are skipped. The rest are locked, so concurrent publishes wait.
    """
    if not 0 < min_file_bytes < max_file_bytes:
        raise ValueError("the least file size must lie between 0 and the greatest")
    for draft in lake.drafts():
        with lake.claim(draft.partitions()):
            _commit_draft(lake, draft)

    def collect_file_stats(
        dates: list[str] | None = None,
    ) -> dict[str, _PartitionFileStats]:
        action = choose_compaction_action(
            F.col("max_file_bytes") > max_file_bytes, min_file_bytes
        )
        stats_df = file_statistics(lake.curated, dates)
        rows = stats_df.select("run_date", "n_files", "n_bytes", action).collect()
        return {day: _PartitionFileStats(*values) for day, *values in rows}

    stats_before = stats_after = collect_file_stats()
    if dates := _get_dates_to_rewrite(stats_before):
        with lake.claim(dates):
            # Another run may have overwritten these partitions before the lock was acquired.
            stats_before = stats_before | collect_file_stats(dates)
            if dates := _get_dates_to_rewrite(stats_before):
                n_bytes = sum(stats_before[day].n_bytes for day in dates)
                _rewrite_partitions(
                    lake, dates, n_bytes, min_file_bytes, max_file_bytes
                )
            stats_after = stats_before | collect_file_stats(dates)
    marked_dates = set(lake.curated.marked())
    return [
        CompactionResult(
            day,
            stats.action,
            stats.n_files,
            stats_after[day].n_files,
            day in marked_dates,
        )
        for day, stats in sorted(stats_before.items())
    ]


def _get_dates_to_rewrite(stats_by_date: dict[str, _PartitionFileStats]) -> list[str]:
    return sorted(day for day in stats_by_date if stats_by_date[day].action != KEEP)


def _rewrite_partitions(
    lake: Lake, dates: list[str], n_bytes: int, min_file_bytes: int, max_file_bytes: int
) -> None:
    with lake.new_draft() as draft:
        write_sized_files(
            lake.curated.read(dates), draft, n_bytes, max_file_bytes, min_file_bytes
        )
        marked_dates = set(dates).intersection(lake.curated.marked())
        Folder(lake.spark, draft.path).touch(
            [f"run_date={day}/{_WAS_MARKED}" for day in marked_dates]
        )
        draft.mark(dates)
        _commit_draft(lake, draft)


def _commit_draft(lake: Lake, draft: PartitionedTable) -> None:
    """Overwrite curated partitions with the draft's marked partitions. Safe to retry."""
    if dates := draft.marked():
        with scoped_settings(lake.spark, _ONE_FILE_PER_TASK_SETTINGS):
            lake.curated.replace(draft.read(dates), dates, balance=False)
        lake.curated.mark(set(dates).intersection(draft.having(_WAS_MARKED)))
        draft.unmark(dates)
