"""Shared operator helpers for document text, document keys and chunked text processing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dailylake.filesystem import MIB
from dailylake.llm.arrays import run_offsets
from dailylake.scratch import materialize
from dailylake.session import scoped_settings, get_shuffle_partitions

# Composite key that identifies and orders documents, even if ids are null or duplicated.
DOC_KEY = ["doc_order", "text_hash"]

_MAX_DOC_ID = 2**63 - 1
# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
_ROW_BYTES = 128
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_of(column: Column | str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def key_columns() -> list[Column]:
    """Return the column expressions that compute ``DOC_KEY``."""
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [
        column.alias(name)
        for column, name in zip([order, F.xxhash64(text_of())], DOC_KEY)
    ]


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and delete its shuffle files."""
    with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_in_waves(
    build_wave: Callable[[int], DataFrame], n_waves: int
) -> DataFrame:
    """Union the waves, materializing them sequentially so only one has shuffle files on disk."""
    waves = [materialize_and_clean_shuffle(build_wave(wave)) for wave in range(n_waves)]
    return reduce(lambda acc, df: acc.union(df), waves)


def shuffle_partition_count(spark: SparkSession, requested: int) -> int:
    """Clamp the partition count of a compute-heavy shuffle to 1-4 times the session setting."""
    session_partitions = get_shuffle_partitions(spark)
    return min(max(requested, session_partitions), 4 * session_partitions)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = MIB
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with about ``chunk_bytes`` in the first column."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).to_numpy() + _ROW_BYTES
        offsets = run_offsets(np.cumsum(sizes) // chunk_bytes).tolist()
        yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    fields: StructType,
    carry: Sequence[Column | str] = ("doc_id",),
    inputs: Sequence[Column] = (),
    chunk_bytes: int = MIB,
) -> DataFrame:
    """Map each row to its ``carry`` columns followed by ``fields``, without a shuffle.

    ``func`` receives a chunk of the ``text`` column and of any additional ``inputs`` as Arrow
    arrays, and returns one array per field. Task memory scales with chunk size, not table size.
    """
    input_cols = [
        column.alias(f"_input_{n}") for n, column in enumerate([text_of(), *inputs])
    ]
    schema = StructType([*df.select(*carry).schema, *fields])
    names = schema.names
    types = to_arrow_schema(fields).types
    n_inputs = len(input_cols)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            results = func(*chunk.columns[:n_inputs])
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(results, types, strict=True)
            ]
            yield pa.record_batch([*chunk.columns[n_inputs:], *arrays], names)

    return df.select(*input_cols, *carry).mapInArrow(map_batches, schema)
