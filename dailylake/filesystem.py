"""Metadata operations on the same Hadoop FileSystem that Spark uses for a path."""

import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")
VISIBLE_NAME_GLOB = "[!_.]*"
MIB = 1024 * 1024
# Prefix of Spark's error message for an unreadable file.
READ_FAILURE_PREFIX = "[FAILED_READ_FILE"

# Each call blocks on a round trip to storage, so run several concurrently.
_PARALLEL_CALLS = 8
# Delimiter that cannot appear in a path.
_SEPARATOR = "//\n//"


class Folder:
    """A directory, which need not exist, on any Hadoop file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, resolved against the default file system if needed."""
        return self._store.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path in the form Spark SQL statements expect."""
        return self._store.makeQualified(self._path).toString()

    def size_bytes(self) -> int:
        """Return the total size of all files under the directory."""
        return self._store.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        """Check whether a file or directory with this name exists."""
        return self._store.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``run_date=*/_SUCCESS``."""
        return sorted(self._names(self._matches(pattern), pattern))

    def stamps(self, pattern: str) -> dict[str, int]:
        """Map each relative path that matches a glob to its modification time in milliseconds."""
        statuses = self._matches(pattern)
        indexed_names = enumerate(self._names(statuses, pattern))
        return {
            name: statuses[index].getModificationTime() for index, name in indexed_names
        }

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        input_stream = self._store.open(self._child(name))
        try:
            return bytes(input_stream.readAllBytes()).decode()
        finally:
            input_stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file via a temp file and rename, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        output_stream = self._store.create(self._child(temp_name))
        try:
            output_stream.write(text.encode())
        finally:
            output_stream.close()
        self.move({temp_name: name})

    def move(self, renames: Mapping[str, str]) -> None:
        """Rename files, creating parent directories as needed. The targets must not exist."""

        def rename(source: str) -> None:
            target = self._child(renames[source])
            self._store.mkdirs(target.getParent())
            if not self._store.rename(self._child(source), target):
                raise OSError(
                    f"cannot rename {source} to {renames[source]} in {self.uri()}"
                )

        with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
            list(pool.map(rename, renames))

    def touch(self, names: list[str]) -> None:
        """Create empty files and any missing parent directories."""
        with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
            list(
                pool.map(
                    lambda name: self._store.create(self._child(name)).close(), names
                )
            )

    def make_temporary(self, name: str) -> None:
        """Create a new subdirectory that is deleted when the application exits."""
        self._store.mkdirs(self._unused(name))
        self._store.deleteOnExit(self._child(name))

    @contextmanager
    def own_file(self, name: str) -> Iterator[None]:
        """Create a new empty file that is deleted when the context exits."""
        file_path = self._unused(name)
        self._store.create(file_path).close()
        try:
            yield
        finally:
            self._store.delete(file_path, False)

    @contextmanager
    def own_subfolder(self) -> Iterator[str]:
        """Create a randomly named subdirectory that is deleted on success and kept on failure."""
        temp_dir = self._unused(uuid.uuid4().hex)
        self._store.mkdirs(temp_dir)
        yield temp_dir.getName()
        self._store.delete(temp_dir, True)

    def _child(self, name: str):
        return self._as_path(self._path, name)

    def _unused(self, name: str):
        if self.has(name):
            raise FileExistsError(f"{self.uri()}/{name} exists already")
        return self._child(name)

    def _matches(self, pattern: str):
        return self._store.globStatus(self._child(pattern)) or []

    def _names(self, statuses, pattern: str) -> list[str]:
        if not statuses:
            return []
        # Concatenate in the JVM, since fetching names individually takes several Py4J calls each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_SEPARATOR)
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(path.split("/")[-depth:])
            for path in joined_paths.split(_SEPARATOR)
        ]
