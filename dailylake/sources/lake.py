"""Data lake layout: raw, staging and curated layers under a single root."""

from collections.abc import Collection, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dailylake.claims import claim
from dailylake.filesystem import Folder
from dailylake.schemas import TOTALS_SCHEMA
from dailylake.scratch import new_scratch_path
from dailylake.sources.partitioned import PartitionedTable

_GLOB_CHARACTERS = frozenset("*?[]{}\\")


@dataclass(frozen=True)
class Lake:
    """A dataset and its totals table under ``root``, which is a path or a Hadoop URI.

    The daily batch skips raw lines containing only spaces, tabs and other control characters. With
    ``tabs_are_data`` it skips only all-space lines, matching the line-level validation jobs.
    """

    spark: SparkSession
    root: str
    dataset: str = "events"
    totals: str = "agg_by_category"
    tabs_are_data: bool = False

    def __post_init__(self) -> None:
        if glob_chars := _GLOB_CHARACTERS.intersection(
            self.root + self.dataset + self.totals
        ):
            raise ValueError(
                f"Spark would take {''.join(sorted(glob_chars))} in a path for a pattern"
            )

    @classmethod
    def temporary(cls, spark: SparkSession, **options) -> "Lake":
        """Create an empty lake in shared scratch storage, removed when the application ends."""
        return cls(spark, new_scratch_path(spark, "lake"), **options)

    def claim(self, dates: Collection[str]) -> AbstractContextManager[None]:
        """Lock the staging and curated totals for these dates, waiting for any conflicting run."""
        lock_path = self.path(f"_claims/{self.totals}")
        return (
            claim(self.spark, lock_path, min(dates), max(dates))
            if dates
            else nullcontext()
        )

    def path(self, relative_path: str) -> str:
        """Resolve a relative path against the lake root."""
        return f"{self.root.rstrip('/')}/{relative_path}"

    @property
    def raw(self) -> str:
        """The directory containing the dataset's raw ``dt=`` partitions."""
        return self.path(f"raw/{self.dataset}")

    def raw_folder(self, run_date: str) -> str:
        """Return the raw partition directory for a logical date."""
        return f"{self.raw}/dt={run_date}"

    @property
    def staging(self) -> PartitionedTable:
        """Totals awaiting data quality checks."""
        return self.table(f"staging/{self.totals}", TOTALS_SCHEMA, "run_date")

    @property
    def curated(self) -> PartitionedTable:
        """Totals that passed data quality checks. Consumers read them via :meth:`published`."""
        return self.table(f"curated/{self.totals}", TOTALS_SCHEMA, "run_date")

    def published(
        self, dates: Iterable[str] | None = None, copy: bool = False
    ) -> DataFrame:
        """Read curated partitions that have a success marker, optionally limited to ``dates``.

        Set ``copy`` if a date may be republished while its rows are still in use.
        """
        return self.curated.read_marked(dates, copy)

    def drafts(self) -> list[PartitionedTable]:
        """List draft copies of curated partitions from running or interrupted compactions."""
        names = Folder(self.spark, self.path(f"_drafts/{self.totals}")).glob("*")
        return [self._draft(name) for name in names]

    @contextmanager
    def new_draft(self) -> Iterator[PartitionedTable]:
        """Yield an empty draft table (see :meth:`drafts`), retained only if the block raises."""
        with Folder(
            self.spark, self.path(f"_drafts/{self.totals}")
        ).own_subfolder() as name:
            yield self._draft(name)

    def table(
        self, name: str, schema: StructType, partition_col: str = "dt"
    ) -> PartitionedTable:
        """Return a partitioned table under the lake root."""
        return PartitionedTable(self.spark, self.path(name), schema, partition_col)

    def _draft(self, name: str) -> PartitionedTable:
        return self.table(f"_drafts/{self.totals}/{name}", TOTALS_SCHEMA, "run_date")
