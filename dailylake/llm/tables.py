"""Read corpus tables, stored as ``NAME.parquet`` in one directory, and locate vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from dailylake.filesystem import MIB, Folder
from dailylake.session import get_task_slots
from dailylake.sources.tables import get_table_path

_SMALL_TABLE_BYTES = 64 * MIB
_BYTES_PER_TASK = MIB // 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its stored schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small table as its single row group yields one task."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = Folder(spark, get_table_path(data_dir, "documents")).size_bytes()
    n_tasks = min(size_bytes // _BYTES_PER_TASK, get_task_slots(spark))
    return (
        docs.repartition(n_tasks)
        if n_tasks > 1 and size_bytes <= _SMALL_TABLE_BYTES
        else docs
    )


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
