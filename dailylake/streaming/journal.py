"""Date-partitioned journal that persists a stream's rows in the lake.

Late rows must never be dropped, so there is no watermark and executor state would grow without
bound. In the lake, a date partition adds no processing cost until a batch touches it again.

Each batch writes one segment (a directory) per date, followed by a marker file recording its
batch range. When the latest eight segments of a date hold the same number of batches, they are
compacted into one. Their slots can then be reused, so the number of directories per date grows
only logarithmically with the number of batches.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dailylake.filesystem import MIB, Folder
from dailylake.sources.buckets import BucketedTable
from dailylake.sources.partitioned import (
    parse_partition_values,
    read_folders,
    write_balanced,
    write_empty_partition,
)

MERGED_AT_ONCE = 8
# A micro-batch waits for its slowest task, so streams write smaller files than batch jobs do.
_TASK_BYTES = 32 * MIB


class _Segment(NamedTuple):
    """A directory holding ``n_batches`` batches, with batch IDs from ``first`` to ``last``."""

    last: int
    n_batches: int
    first: int
    folder: str

    def label(self) -> str:
        return f"{self.folder}/_batches_{self.last}_{self.n_batches}_{self.first}"


@dataclass(frozen=True)
class Journal:
    """Segments stored at ``path/dt=D/slot=N``; ``schema`` includes the partition ``column``.

    Setting ``key`` enables shuffle-free lookups by that key. Otherwise, ``combine`` may reduce
    rows during compaction, provided that it does not change the results for readers.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    column: str = "dt"

    def append(self, rows: DataFrame, batch_id: int) -> list[str]:
        """Write a batch and return the affected dates. A replay replaces the earlier write."""
        segments_by_date = self._parts(before=batch_id)
        while self._merge_newest(segments_by_date):
            segments_by_date = self._parts(before=batch_id)
        self._write(self._buckets.deal(rows) if self.key else rows, segments_by_date)
        root = Folder(self.spark, self.path)
        committed = {segment.folder for segment in self._labelled()}
        written = [
            name
            for name in root.glob(f"{self.column}=*/slot=*")
            if name not in committed
        ]
        root.touch([_Segment(batch_id, 1, batch_id, name).label() for name in written])
        return [parse_partition_values(name)[0] for name in written]

    def read(
        self, dates: Iterable[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given dates (all by default), optionally only batch IDs below ``before``."""
        return self._read(self._folders(dates, before))

    def look_up(
        self, rows: DataFrame, n_rows: dict[str, int], before: int
    ) -> DataFrame:
        """Look up the keys of ``rows`` in earlier batches; ``n_rows`` is its row count per date."""
        return self._buckets.look_up(
            self._folders(n_rows, before), rows, sum(n_rows.values())
        )

    @cached_property
    def _buckets(self) -> BucketedTable:
        return BucketedTable(self.spark, self.path, self.schema, self.key)

    def _labelled(self) -> list[_Segment]:
        names = Folder(self.spark, self.path).glob(f"{self.column}=*/slot=*/_batches_*")
        markers = (name.rpartition("/_batches_") for name in names)
        return [
            _Segment(*map(int, suffix.split("_")), folder)
            for folder, _, suffix in markers
        ]

    def _parts(self, before: int | None) -> dict[str, list[_Segment]]:
        """Return each date's segments, newest first, covering every batch exactly once."""
        segments_by_date = defaultdict(list)
        for segment in sorted(self._labelled(), reverse=True):
            if before is None or segment.last < before:
                selected = segments_by_date[parse_partition_values(segment.folder)[0]]
                if not selected or segment.last < selected[-1].first:
                    selected.append(segment)
        return dict(segments_by_date)

    def _folders(self, dates: Iterable[str] | None, before: int | None) -> list[str]:
        segments = self._parts(before)
        selected_dates = (
            segments.keys() if dates is None else segments.keys() & set(dates)
        )
        return [
            segment.folder
            for day in sorted(selected_dates)
            for segment in segments[day]
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in folders]
        return read_folders(self.spark, self.path, paths, self.schema)

    def _write(self, rows: DataFrame, parts: dict[str, list[_Segment]]) -> None:
        """Write each date's rows to a slot not used by any of its segments in ``parts``."""
        slot_map = ",".join(
            f"{day}:{_find_free_slot(segments)}" for day, segments in parts.items()
        )
        slot = F.str_to_map(F.lit(slot_map))[F.col(self.column).cast("string")].cast(
            "int"
        )
        output_df = rows.select(*self.schema.names, F.zeroifnull(slot).alias("slot"))
        if self.key:
            self._buckets.write(output_df, "slot")
        else:
            write_balanced(
                output_df, self.path, self.column, "slot", task_bytes=_TASK_BYTES
            )

    def _merge_newest(self, parts: dict[str, list[_Segment]]) -> bool:
        """Compact dates with enough recent segments of equal size; return whether any qualified."""
        compacted, source_folders = [], []
        for day, segments in parts.items():
            latest = segments[:MERGED_AT_ONCE]
            if (
                len(latest) == MERGED_AT_ONCE
                and latest[0].n_batches == latest[-1].n_batches
            ):
                folder = f"{self.column}={day}/slot={_find_free_slot(segments)}"
                n_batches = MERGED_AT_ONCE * latest[0].n_batches
                compacted.append(
                    _Segment(latest[0].last, n_batches, latest[-1].first, folder)
                )
                source_folders += [segment.folder for segment in latest]
        if not compacted:
            return False
        if self.key:
            with self._buckets.scan(source_folders) as df:
                self._write(df, parts)
        else:
            df = self._read(source_folders)
            self._write(self.combine(df) if self.combine else df, parts)
        # A reused slot that received no rows still holds stale data, so clear it.
        for folder in {seg.folder for seg in compacted} & {
            seg.folder for seg in self._labelled()
        }:
            write_empty_partition(
                self.spark, f"{self.path}/{folder}", df.drop(self.column).schema
            )
        Folder(self.spark, self.path).touch([segment.label() for segment in compacted])
        return True


def _find_free_slot(segments: list[_Segment]) -> int:
    used_slots = {
        int(parse_partition_values(segment.folder)[1]) for segment in segments
    }
    return min(set(range(len(used_slots) + 1)) - used_slots)
