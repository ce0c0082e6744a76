"""A date-partitioned, copy-on-write table with atomic commits and optimistic concurrency.

A writer writes changed dates to new ``dt=D/version=V`` folders. It then commits a manifest of all
current folders under the next version number, unless another writer has already used that number.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.claims import claim
from dailylake.filesystem import Folder
from dailylake.sources.buckets import BucketedTable
from dailylake.sources.partitioned import parse_partition_values, read_folders


class Version(NamedTuple):
    """A snapshot: the commit number (0 before any commit) and the folder of each non-empty date."""

    number: int
    folders: dict[str, str]

    def of_dates(self, dates: Iterable[str] | None = None) -> list[str]:
        """Return the folders for the given dates (default: all)."""
        selected_dates = (
            self.folders.keys() if dates is None else self.folders.keys() & set(dates)
        )
        return [self.folders[run_date] for run_date in sorted(selected_dates)]


@dataclass(frozen=True)
class VersionedTable(BucketedTable):
    """A bucketed table with a commit log that tracks which folders are current."""

    def current(self) -> Version:
        """Return the latest version. Commit numbers are consecutive, so no listing is needed."""
        commits, upper_bound = self._commits(), 1
        while commits.has(str(upper_bound)):
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound), True, key=lambda n: not commits.has(str(n))
        )
        return Version(
            number,
            _index_folders_by_date(
                commits.read_text(str(number)).split() if number else []
            ),
        )

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot; later commits do not affect the returned DataFrame."""
        folders = [f"{self.path}/{folder}" for folder in self.current().of_dates(dates)]
        return read_folders(self.spark, self.path, folders, self.schema)

    def prepare(
        self, base_version: Version, bucketed_df: DataFrame, dates: Iterable[str]
    ) -> Version:
        """Stage a version that replaces ``dates`` with these rows; readers do not see it yet."""
        version_id = f"v{uuid.uuid4().hex}"
        self.write(bucketed_df.withColumn("version", F.lit(version_id)), "version")
        new_folders = Folder(self.spark, self.path).glob(f"dt=*/version={version_id}")
        unchanged_folders = base_version.of_dates(
            base_version.folders.keys() - set(dates)
        )
        return Version(
            base_version.number + 1,
            _index_folders_by_date([*unchanged_folders, *new_folders]),
        )

    def commit(self, version: Version) -> bool:
        """Publish a prepared version, or return False if its base version is no longer current."""
        with claim(self.spark, f"{self.path}/_claims"):
            if self._commits().has(str(version.number)):
                return False
            self._commits().write_text(
                str(version.number), "\n".join(version.of_dates())
            )
            return True

    def superseded(self) -> list[str]:
        """List folders outside the current version, for a retention job to delete once expired."""
        folders = Folder(self.spark, self.path).glob("dt=*/version=*")
        current_folders = set(self.current().of_dates())
        return [
            f"{self.path}/{folder}"
            for folder in folders
            if folder not in current_folders
        ]

    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_commits")


def _index_folders_by_date(folders: Iterable[str]) -> dict[str, str]:
    return {parse_partition_values(folder)[0]: folder for folder in folders}
