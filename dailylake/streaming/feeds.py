"""Helpers for starting streaming queries and replaying stored tables as streams."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dailylake.scratch import new_scratch_path
from dailylake.sources.lake import Lake

# Small enough for a replayed batch to be read by several tasks.
_MAX_ROWS_PER_FILE = 200_000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a folder as a stream.

    Without ``files_per_batch``, a micro-batch includes all pending files, so a job with a
    backlog reprocesses each date once rather than once for every few files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, the file source ignores files over a week older than the latest file.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def replay_table_as_stream(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = 2
) -> DataFrame:
    """Replay a stored table as a stream of approximately ``num_batches`` micro-batches.

    A table with enough files is streamed in place; otherwise a copy with more files is streamed.
    """
    table_df = spark.read.schema(schema).parquet(path)
    if len(table_df.inputFiles()) < num_batches:
        path = new_scratch_path(spark, "feed")
        rows_per_file = min(
            _MAX_ROWS_PER_FILE, max(1, math.ceil(table_df.count() / num_batches))
        )
        table_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        table_df = spark.read.schema(schema).parquet(path)
    return read_parquet_stream(
        spark, path, schema, max(1, math.ceil(len(table_df.inputFiles()) / num_batches))
    )


def follow(
    lake: Lake,
    stream_name: str,
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the lake, so it can resume after a restart.

    Without an ``interval`` such as '1 minute', it stops after processing all available data.
    Spark retries interrupted micro-batches, so ``handle_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", get_stream_path(lake, stream_name, "checkpoint"))
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )


def get_stream_path(lake: Lake, stream_name: str, component: str) -> str:
    """Return the path of one component of a stream's state. Components are only valid together."""
    return lake.path(f"streams/{lake.dataset}/{stream_name}/{component}")
