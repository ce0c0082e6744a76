"""Per-file operations that run on executors: write by name, list, inspect and read.

Spark's file sources cannot do this: they generate output file names, skip hidden and empty
files, read each file in full, and infer the codec from the file name. Tasks access storage
through ``pyarrow.fs``, which supports mounted file systems, HDFS, S3, Google Cloud and Azure.
"""

import hashlib
import shutil
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from dailylake.filesystem import READ_FAILURE_PREFIX, Folder
from dailylake.schemas import (
    BIGINT,
    BOOLEAN,
    LAKE_OBJECT_SCHEMA,
    STRING,
    STRING_ARRAY,
    build_schema,
)
from dailylake.session import create_small_dataframe, get_task_slots
from dailylake.sources.compression import is_misnamed, read_line_batches

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = build_schema(LAKE_OBJECT_SCHEMA, is_folder=BOOLEAN)
_ARROW_ENTRY_SCHEMA = pa.schema(
    zip(_ENTRY_SCHEMA.names, (pa.string(), pa.int64(), pa.timestamp("us"), pa.bool_()))
)
_FIRST_LINE_SCHEMA = build_schema(
    first_line_no=BIGINT, first_line=STRING, is_misnamed=BOOLEAN, problem=STRING
)
_ARROW_FIRST_LINE_TYPE = pa.struct(
    zip(_FIRST_LINE_SCHEMA.names, (pa.int64(), pa.string(), pa.bool_(), pa.string()))
)
_LINE_SCHEMA = build_schema(object_path=STRING, line_no=BIGINT, line=STRING)


def write_objects(files_df: DataFrame, root: str) -> DataFrame:
    """Lazily write each row's binary ``content`` to ``root/object_path``.

    The result replaces ``content`` with ``size_bytes`` and ``content_md5``, computed by reading
    the file back. Writes are idempotent, so task retries are safe.
    """
    uri = _to_arrow_uri(files_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            sizes, digests = [], []
            for object_path, content in zip(
                batch["object_path"].to_pylist(), batch["content"]
            ):
                with _open_atomic_writer(store, f"{base_path}/{object_path}") as sink:
                    sink.write(content.as_buffer())
                with store.open_input_file(f"{base_path}/{object_path}") as source:
                    stored_content = source.read_buffer()
                sizes.append(stored_content.size)
                digests.append(
                    hashlib.md5(stored_content, usedforsecurity=False).hexdigest()
                )
            yield (
                batch.drop_columns("content")
                .append_column("size_bytes", pa.array(sizes, pa.int64()))
                .append_column("content_md5", pa.array(digests, pa.string()))
            )

    output_schema = build_schema(
        files_df.drop("content").schema, size_bytes=BIGINT, content_md5=STRING
    )
    return files_df.mapInArrow(write_partition, output_schema)


def copy_objects(
    spark: SparkSession, paths: list[str], target_folder: str
) -> DataFrame:
    """Lazily copy files of any size into ``target_folder``; a single task streams each file."""
    uri = _to_arrow_uri(spark, target_folder)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for source_uri in batch["object_path"].to_pylist():
                source_store, path = fs.FileSystem.from_uri(source_uri)
                with (
                    source_store.open_input_stream(path, compression=None) as source,
                    _open_atomic_writer(
                        store, f"{base_path}/{path.rpartition('/')[2]}"
                    ) as sink,
                ):
                    shutil.copyfileobj(source, sink)
            yield batch

    source_uris = [(_to_arrow_uri(spark, path),) for path in paths]
    sources_df = create_small_dataframe(
        spark, source_uris, build_schema(object_path=STRING)
    )
    return _repartition_files(sources_df).mapInArrow(copy_partition, sources_df.schema)


def list_objects(
    spark: SparkSession, root: str, folders: list[str], depth: int = 1
) -> DataFrame:
    """List ``folders``, including hidden and empty files, with paths relative to ``root``.

    With ``depth=1``, subfolders are flagged ``is_folder`` but not traversed. A greater depth
    lists all nested files: folders are repartitioned across tasks at each of the first ``depth``
    levels, and the last level's tasks list the rest recursively.
    """
    uri = _to_arrow_uri(spark, root)

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            store, base_path = fs.FileSystem.from_uri(uri)
            for batch in batches:
                is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
                yield batch.filter(~is_folder).cast(_ARROW_ENTRY_SCHEMA)
                for folder in batch["object_path"].filter(is_folder).to_pylist():
                    yield _list_entries(store, base_path, folder, recursive)

        return _repartition_files(entries_df).mapInArrow(list_partition, _ENTRY_SCHEMA)

    entries_df = create_small_dataframe(
        spark, [(folder, None, None, True) for folder in folders], _ENTRY_SCHEMA
    )
    for level in range(1, depth + 1):
        entries_df = expand_folders(entries_df, recursive=1 < level == depth)
    return entries_df


def with_first_line(
    listing_df: DataFrame, root: str, blank_chars: str = " "
) -> DataFrame:
    """Add each file's ``first_line`` and ``first_line_no``, skipping lines of only ``blank_chars``.

    Reading stops at that line. ``is_misnamed`` flags files that Spark's readers would skip or
    misread because of their name, and ``problem`` holds the read error, if any.
    """
    uri = _to_arrow_uri(listing_df.sparkSession, root)

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        store, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            files = zip(
                batch["object_path"].to_pylist(), batch["size_bytes"].to_pylist()
            )
            first_lines = [
                _read_first_line(store, f"{base_path}/{path}", size, blank_chars)
                for path, size in files
            ]
            columns = [
                *batch.columns,
                *pa.array(first_lines, _ARROW_FIRST_LINE_TYPE).flatten(),
            ]
            yield pa.record_batch(
                columns, [*batch.schema.names, *_FIRST_LINE_SCHEMA.names]
            )

    return _repartition_files(listing_df).mapInArrow(
        inspect_partition, build_schema([*listing_df.schema, *_FIRST_LINE_SCHEMA])
    )


def read_lines(listing_df: DataFrame, root: str, unfinished: bool = False) -> DataFrame:
    """Read files as ``object_path``, 1-based ``line_no`` and ``line``, regardless of file name.

    A single task streams each file, so use this only for files that Spark's readers cannot handle.
    With ``unfinished``, truncated files are read as far as possible, even if compressed.
    """
    uri = _to_arrow_uri(listing_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base_path = fs.FileSystem.from_uri(uri)
        for object_path in (
            path for batch in batches for path in batch["object_path"].to_pylist()
        ):
            try:
                with store.open_input_stream(
                    f"{base_path}/{object_path}", compression=None
                ) as source:
                    yield from _number_line_batches(
                        object_path, read_line_batches(source, unfinished)
                    )
            except OSError as error:
                raise OSError(
                    f"{READ_FAILURE_PREFIX}] Cannot read {base_path}/{object_path}: {error}"
                ) from error

    return _repartition_files(listing_df.select("object_path")).mapInArrow(
        read_partition, _LINE_SCHEMA
    )


def read_parquet_column_names(listing_df: DataFrame, root: str) -> DataFrame:
    """Return each Parquet file's ``object_path`` and the ``columns`` listed in its footer."""
    uri = _to_arrow_uri(listing_df.sparkSession, root)

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            paths = (
                f"{base_path}/{object_path}"
                for object_path in batch["object_path"].to_pylist()
            )
            columns = [pq.read_schema(path, filesystem=store).names for path in paths]
            yield batch.append_column(
                "columns", pa.array(columns, pa.list_(pa.string()))
            )

    files_df = _repartition_files(listing_df.select("object_path"))
    return files_df.mapInArrow(
        read_footers, build_schema(object_path=STRING, columns=STRING_ARRAY)
    )


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    scheme, _, location = Folder(spark, path).uri().rstrip("/").partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{location}"


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition to a fixed task count, since the cost depends on file count, not row size."""
    return files_df.repartition(get_task_slots(files_df.sparkSession), "object_path")


@contextmanager
def _open_atomic_writer(store: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. Object stores do so natively; mounted file systems need a rename."""
    folder = path.rpartition("/")[0]
    write_path = path
    if isinstance(store, fs.LocalFileSystem):
        store.create_dir(folder)
        write_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with store.open_output_stream(write_path, compression=None) as sink:
        yield sink
    if write_path != path:
        store.move(write_path, path)


def _list_entries(
    store: fs.FileSystem, base_path: str, folder: str, recursive: bool
) -> pa.RecordBatch:
    selector = fs.FileSelector(
        f"{base_path}/{folder}", allow_not_found=True, recursive=recursive
    )
    entries = store.get_file_info(selector)
    columns = [
        [entry.path.removeprefix(f"{base_path}/") for entry in entries],
        [entry.size for entry in entries],
        [entry.mtime for entry in entries],
        [entry.type == fs.FileType.Directory for entry in entries],
    ]
    return pa.record_batch(columns, schema=_ARROW_ENTRY_SCHEMA)


def _read_first_line(
    store: fs.FileSystem, path: str, size_bytes: int | None, blank_chars: str
) -> tuple:
    if not size_bytes:
        return None, None, False, None
    try:
        with store.open_input_file(path) as source:
            misnamed = is_misnamed(path, source.read(16))
            source.seek(0)
            lines = enumerate(
                (line for batch in read_line_batches(source) for line in batch), 1
            )
            non_blank_lines = (
                (line_no, line) for line_no, line in lines if line.strip(blank_chars)
            )
            return *next(non_blank_lines, (None, None)), misnamed, None
    except OSError as error:
        return None, None, False, f"Cannot read {path}: {error}"


def _number_line_batches(
    object_path: str, batches: Iterator[list[str]]
) -> Iterator[pa.RecordBatch]:
    next_line_no = 1
    for lines in filter(None, batches):
        line_numbers = pa.array(
            range(next_line_no, next_line_no + len(lines)), pa.int64()
        )
        yield pa.record_batch(
            [pa.repeat(object_path, len(lines)), line_numbers, lines],
            _LINE_SCHEMA.names,
        )
        next_line_no += len(lines)
