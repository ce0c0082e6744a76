"""Distributed line numbering for text files of any size.

A task can only number lines within the file block it reads. A running total of the blocks' line
counts gives each block its offset, so no task has to read a whole file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailylake.operators.joins import lookup_join
from dailylake.scratch import materialize


def decoded(path: Column) -> Column:
    """Decode a percent-encoded path or file name from a scan's ``_metadata``."""
    # A plus sign is literal in a path, but form decoding would turn it into a space.
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def select_lines_with_position(text_df: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` plus ``block``, ``position`` and ``line`` from a text scan."""
    return text_df.select(
        *columns,
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )


def assign_line_numbers(positioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number each document's lines, returning its ``keys``, a 1-based ``line_no`` and ``line``.

    ``block`` must order a document's blocks, and ``position`` must be consecutive within each.
    The lines are materialized first because a second scan may split the files differently.
    """
    lines_df = materialize(positioned_df.select(*keys, "block", "position", "line"))
    blocks_df = lines_df.groupBy(*keys, "block").agg(
        F.count("*").alias("n_lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy(*keys).orderBy("block"))
    offsets_df = blocks_df.select(
        *keys, "block", (last_line_no - F.col("last_position")).alias("shift")
    )
    line_no = (F.col("position") + F.col("shift")).cast("int").alias("line_no")
    return lookup_join(lines_df, materialize(offsets_df), [*keys, "block"]).select(
        *keys, line_no, "line"
    )
