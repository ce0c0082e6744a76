"""Validation of raw CSV files and lines. All checks support both uploads and landed files."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.functions.csv_cells import (
    parse_number,
    cell_at,
    is_expected_header,
    split_cells,
)
from dailylake.functions.dates import as_run_date
from dailylake.functions.evaluation import with_columns_evaluated_once
from dailylake.schemas import EVENT_SCHEMA


def input_summary(file_sizes: DataFrame, days: DataFrame) -> DataFrame:
    """Sum the files' size_bytes and n_data_lines for each ``dt`` in ``days``.

    An empty file counts as input.
    """
    combined = days.select("dt").unionByName(file_sizes, allowMissingColumns=True)
    return combined.groupBy(as_run_date()).agg(
        (F.count("file_name") > 0).alias("has_input"),
        F.count("file_name").alias("n_files"),
        F.zeroifnull(F.sum("size_bytes")).alias("n_bytes"),
        F.zeroifnull(F.sum("n_data_lines")).alias("n_data_lines"),
    )


def header_report(files: DataFrame) -> DataFrame:
    """Report whether and how each file's header differs from the expected header."""
    header = F.col("names")
    missing = F.array_except(F.lit(sorted(EVENT_SCHEMA.names)), header)
    status = (
        F.when(header.isNull(), "empty")
        .when(is_expected_header(header), "ok")
        .when(F.array_size(missing) > 0, "missing columns")
        .when(F.array_size(header) > len(EVENT_SCHEMA), "extra columns")
        .otherwise("reordered")
    )
    return files.select(
        "dt",
        "file_name",
        status.alias("status"),
        F.zeroifnull(F.array_size(header)).alias("n_columns"),
        F.when(F.array_size(missing) > 0, F.array_join(missing, ",")).alias(
            "missing_names"
        ),
    )


def drifted_files(files: DataFrame) -> DataFrame:
    """Return the header report for files whose header is present but not the expected one."""
    return header_report(files.filter(~is_expected_header(F.col("names"))))


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the header report for files that :func:`parse_events_by_name` has to skip."""
    return header_report(files.filter(~_header_has_each_column_once()))


def checked_lines(lines: DataFrame, *carried: str) -> DataFrame:
    """Parse and validate lines from files with the expected header, keeping ``carried`` columns.

    ``reason`` and ``raw_line`` are populated only for invalid lines.
    """
    parseable_lines = lines.filter(is_expected_header(F.col("names")))
    n_cells = F.array_size("cells")
    reason = (
        F.when(n_cells < len(EVENT_SCHEMA), "too few cells")
        .when(n_cells > len(EVENT_SCHEMA), "too many cells")
        .when(F.isnull("event_id"), "missing id")
        .when(F.isnotnull("amount_cell") & F.isnull("amount"), "bad amount")
    )
    return _parse_typed_columns(parseable_lines, *range(len(EVENT_SCHEMA))).select(
        "dt",
        "file_name",
        "line_no",
        *carried,
        *EVENT_SCHEMA.names,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("raw_line"),
    )


def parse_events_by_name(lines: DataFrame) -> DataFrame:
    """Parse lines into typed rows by column name, allowing reordered and extra columns."""
    indices = (
        (F.array_position("names", name) - 1).cast("int") for name in EVENT_SCHEMA.names
    )
    return _parse_typed_columns(
        lines.filter(_header_has_each_column_once()), *indices
    ).select("dt", *EVENT_SCHEMA.names)


def _parse_typed_columns(lines: DataFrame, *places: Column | int) -> DataFrame:
    """Split lines into ``cells`` and read id, category and amount at the indices in ``places``."""
    event_id, category, amount = (cell_at(F.col("cells"), index) for index in places)
    split_lines = with_columns_evaluated_once(lines, cells=split_cells(F.col("line")))
    extracted = with_columns_evaluated_once(
        split_lines, event_id=event_id, category=category, amount_cell=amount
    )
    return extracted.withColumn("amount", parse_number(F.col("amount_cell")))


def _header_has_each_column_once() -> Column:
    n_others = F.array_size("names") - 1
    return reduce(
        and_,
        [
            F.array_size(F.array_remove("names", name)) == n_others
            for name in EVENT_SCHEMA.names
        ],
    )
