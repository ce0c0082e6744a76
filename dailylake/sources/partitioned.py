"""Parquet tables partitioned by logical date, with per-partition overwrites and success markers."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dailylake.filesystem import VISIBLE_NAME_GLOB, Folder
from dailylake.schemas import BIGINT, build_schema
from dailylake.scratch import materialize
from dailylake.session import (
    file_writing_settings,
    scoped_settings,
    create_small_dataframe,
)

MARKER = "_SUCCESS"
# Backup folder that holds success markers while their partitions are being overwritten.
_MARKERS_ASIDE = "_unmarked"
_READ_ATTEMPTS = 20


def partition_writer(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a Parquet writer that uses dynamic partition overwrite and writes no success markers.

    The overwrite mode is set on the writer, so other partitions are preserved regardless of the
    session config.
    """
    return (
        rows.write.format("parquet")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .partitionBy(*columns)
    )


def write_balanced(
    rows: DataFrame,
    path: str,
    *columns: str,
    sort_by: Sequence[str] = (),
    task_bytes: int | None = None,
    **options,
) -> None:
    """Overwrite partitions, rebalancing to avoid both small files and skewed tasks.

    Each partition gets about one file per ``task_bytes`` of shuffle data, which defaults to the
    session's advisory partition size.
    """
    rebalanced_df = rows.hint("rebalance", columns[0]).sortWithinPartitions(
        *columns, *sort_by
    )
    with scoped_settings(rows.sparkSession, file_writing_settings(task_bytes)):
        partition_writer(rebalanced_df, *columns).save(path, **options)


def write_empty_partition(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Overwrite one partition with an empty table, for when its replacement has no rows."""
    partition_writer(create_small_dataframe(spark, [], schema)).save(folder)


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned as ``path/column=VALUE``; ``schema`` includes the partition column."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str

    def folder(self, value: str) -> str:
        """Return the path of one partition."""
        return f"{self.path}/{self.column}={value}"

    def partitions(self) -> list[str]:
        """Return the sorted values of all existing partitions."""
        return self._values(f"{self.column}=*")

    def marked(self) -> list[str]:
        """Return the sorted values of partitions that have a success marker."""
        return self.having(MARKER)

    def having(self, file_name: str) -> list[str]:
        """Return the sorted values of partitions that contain ``file_name``."""
        return self._values(f"{self.column}=*/{file_name}")

    def read(self, values: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing files in the others."""
        return read_folders(self.spark, self.path, self._folders(values), self.schema)

    def read_marked(
        self, values: Iterable[str] | None = None, copy: bool = False
    ) -> DataFrame:
        """Like :meth:`read`, but limited to partitions that have a success marker.

        Retries if the markers change during file listing, so no partition is read partially. A
        later overwrite makes the read fail, unless ``copy`` materializes it in scratch space.
        """
        requested_values = None if values is None else set(values)
        for _ in range(_READ_ATTEMPTS):
            markers = self._marker_stamps(requested_values)
            try:
                df = materialize(self.read(markers)) if copy else self.read(markers)
            except (Py4JJavaError, PySparkException):
                if markers.items() <= self._marker_stamps(requested_values).items():
                    raise
            else:
                if markers.items() <= self._marker_stamps(requested_values).items():
                    return df
        raise TimeoutError(f"{self.path} is replaced faster than it can be read")

    def file_sizes(self, values: Iterable[str] | None = None) -> DataFrame:
        """Return each data file's partition value and ``size_bytes``, using only the listing."""
        partition_type = self.schema[self.column].dataType
        folders = self._folders(values)
        if not folders:
            return create_small_dataframe(
                self.spark,
                [],
                build_schema(**{self.column: partition_type}, size_bytes=BIGINT),
            )
        files_df = (
            self.spark.read.format("binaryFile")
            .option("basePath", self.path)
            .load(folders)
        )
        return files_df.select(
            F.col(self.column).cast(partition_type), F.col("length").alias("size_bytes")
        )

    def replace(
        self, rows: DataFrame, values: Iterable[str] = (), balance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows`` and preserve all others.

        Spark stages the new files and deletes the old ones one by one on job commit, so the
        partitions in ``values`` are unmarked first. If the write fails, markers are restored for
        those whose files are unchanged. Partitions in ``values`` that receive no rows are
        truncated, since a dynamic overwrite alone would leave stale rows.
        ``balance=False`` keeps the partitioning of ``rows`` and avoids a shuffle.
        """
        values = set(values)
        rows = rows.select(*self.schema.names)
        files_before = self._data_files(values)
        unmarked = self.unmark(values)
        try:
            if balance:
                write_balanced(rows, self.path, self.column)
            else:
                partition_writer(rows, self.column).save(self.path)
        except Exception:
            files_after = self._data_files(unmarked)
            self._take_markers_back(
                {
                    value
                    for value in unmarked
                    if files_after[value] == files_before[value]
                }
            )
            raise
        for value, files in self._data_files(set(files_before)).items():
            if files & files_before[value]:
                write_empty_partition(
                    self.spark, self.folder(value), rows.drop(self.column).schema
                )

    def mark(self, values: Iterable[str]) -> None:
        """Write success markers for the given partitions."""
        values = set(values)
        self._take_markers_back(values)
        Folder(self.spark, self.path).touch([self._marker(value) for value in values])

    def unmark(self, values: Iterable[str]) -> set[str]:
        """Move the partitions' markers to the backup folder and return the values that had one."""
        if marked := set(values):
            marked.intersection_update(self.marked())
            backup_prefix = f"{_MARKERS_ASIDE}/{uuid.uuid4().hex}"
            moves = {
                self._marker(value): f"{backup_prefix}_{value}" for value in marked
            }
            Folder(self.spark, self.path).move(moves)
        return marked

    def _take_markers_back(self, values: set[str]) -> None:
        root = Folder(self.spark, self.path)
        if paths := root.glob(f"{_MARKERS_ASIDE}/*"):
            backups = {
                path.removeprefix(_MARKERS_ASIDE).partition("_")[2]: path
                for path in paths
            }
            values_to_restore = values.intersection(backups).difference(self.marked())
            root.move(
                {backups[value]: self._marker(value) for value in values_to_restore}
            )

    def _marker(self, value: str) -> str:
        return f"{self.column}={value}/{MARKER}"

    def _marker_stamps(self, values: set[str] | None) -> dict[str, int]:
        stamps = Folder(self.spark, self.path).stamps(self._marker("*"))
        stamps_by_value = {
            parse_partition_values(path)[0]: stamp for path, stamp in stamps.items()
        }
        return {
            value: stamps_by_value[value]
            for value in stamps_by_value
            if values is None or value in values
        }

    def _data_files(self, values: set[str]) -> dict[str, set[str]]:
        files_by_value = defaultdict(set)
        if values and (existing_values := self._present(values)):
            pattern = (
                f"{self.column}={{{','.join(existing_values)}}}/{VISIBLE_NAME_GLOB}"
            )
            for path in Folder(self.spark, self.path).glob(pattern):
                files_by_value[parse_partition_values(path)[0]].add(path)
        return files_by_value

    def _values(self, pattern: str) -> list[str]:
        paths = Folder(self.spark, self.path).glob(pattern)
        return [parse_partition_values(path)[0] for path in paths]

    def _folders(self, values: Iterable[str] | None) -> list[str]:
        return [self.folder(value) for value in self._present(values)]

    def _present(self, values: Iterable[str] | None) -> list[str]:
        existing_values = self.partitions()
        return (
            existing_values
            if values is None
            else sorted(set(values).intersection(existing_values))
        )


def parse_partition_values(name: str) -> list[str]:
    """Parse the partition values from a relative path such as ``dt=2026-06-01/batch=3``."""
    return [segment.partition("=")[2] for segment in name.split("/") if "=" in segment]


def read_folders(
    spark: SparkSession, root: str, folders: list[str], schema: StructType
) -> DataFrame:
    """Read partition folders under ``root``, taking partition column types from ``schema``."""
    if not folders:
        return create_small_dataframe(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*folders).select(*schema.names)
