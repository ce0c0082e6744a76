"""The raw layer: CSV files with a header, partitioned by logical date."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.filesystem import VISIBLE_NAME_GLOB
from dailylake.functions.csv_cells import (
    parse_number,
    cell_at,
    parse_header_names,
    is_blank,
    is_expected_header,
    split_cells,
)
from dailylake.functions.dates import as_run_date, distinct_dates, date_filter
from dailylake.functions.evaluation import with_columns_evaluated_once
from dailylake.functions.text import is_hidden
from dailylake.operators.joins import lookup_join
from dailylake.schemas import (
    DATE,
    DATED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    STRING,
    build_schema,
)
from dailylake.scratch import materialize
from dailylake.sources.lake import Lake
from dailylake.sources.objects import (
    copy_objects,
    list_objects,
    read_lines,
    with_first_line,
)
from dailylake.sources.partitioned import write_balanced
from dailylake.sources.text import (
    decoded,
    assign_line_numbers,
    select_lines_with_position,
)
from dailylake.sources.uploads import CsvFeed

# For actions on raw rows: lets Spark pack about 32 small files into one task.
SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}

# Spark's CSV reader treats a line as blank if it contains only characters up to U+0020.
_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))
_CSV_WRITE_OPTIONS = {
    "format": "csv",
    "header": True,
    "escape": '"',
    # Use a character that never occurs in a line. The default, NUL, is dropped from quoted cells.
    "charToEscapeQuoteEscaping": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "compression": "none",
    "emptyValue": "",
}
# The CSV reader drops each file's header without a shuffle, but it limits the column count.
# Set sep, quote and escape to characters that never occur in a line, so it returns whole lines.
_DATA_LINE_READ_OPTIONS = {
    "format": "csv",
    # Name the column after the header line to avoid a header mismatch warning for every file.
    "schema": build_schema(**{",".join(EVENT_SCHEMA.names): STRING}, dt=DATE),
    "header": True,
    "sep": "\r",
    "quote": "\n",
    "escape": "\n",
    # The parser allocates these for each file, by default a million characters and 20,480 cells.
    "inputBufferSize": 4096,
    "maxColumns": 2,
}
_TEXT_READ_OPTIONS = {"format": "text", "schema": build_schema(value=STRING)}
_SCAN_OPTIONS = {
    # By default, Spark reads some hidden files, such as _metadata and _a=b.
    "pathGlobFilter": VISIBLE_NAME_GLOB,
    # Skip checksum files on mounted file systems: they go stale when other tools replace a file,
    # and Hadoop cannot resolve the checksum path of a file with a colon in its name.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class DateInput(NamedTuple):
    """A summary of a date's non-hidden input, with the first example of each type of error."""

    n_files: int
    n_bytes: int
    subfolder: str | None
    problem: str | None
    drifted_file: str | None
    has_misnamed_file: bool


def land_files(lake: Lake, run_date: str, paths: list[str]) -> None:
    """Copy files into a date's raw partition, overwriting files with the same name."""
    copies_df = copy_objects(lake.spark, paths, lake.raw_folder(run_date))
    copies_df.write.format("noop").mode("overwrite").save()


def list_raw_dates(lake: Lake) -> list[str]:
    """Return the sorted logical dates that have a raw partition."""
    return lake.table(f"raw/{lake.dataset}", DATED_EVENT_SCHEMA).partitions()


def inspect_dates(lake: Lake, dates: list[str]) -> dict[str, DateInput]:
    """Summarize the raw partition of each date that has input, with one short read per file."""
    file_name = F.col("file_name")
    entries_by_date = _list_entries_with_headers(
        lake, dates, _get_blank_chars(lake)
    ).groupBy(as_run_date())
    summary_df = entries_by_date.agg(
        F.count("*"),
        F.sum("size_bytes"),
        F.min(F.when(F.col("is_folder"), file_name)),
        F.min("problem"),
        F.min(F.when(~is_expected_header(F.col("names")), file_name)),
        F.bool_or("is_misnamed"),
    )
    return {run_date: DateInput(*stats) for run_date, *stats in summary_df.collect()}


def read_raw_events(
    lake: Lake,
    dates: list[str],
    strict_numbers: bool = True,
    inputs: dict[str, DateInput] | None = None,
) -> DataFrame:
    """Read the dates' non-hidden files with the fixed event schema; headers must match it.

    Missing cells, empty cells and non-numeric amounts become null; extra cells are dropped.
    With ``strict_numbers=False``, NaN and Infinity are also accepted as amounts. Pass ``inputs``
    to avoid inspecting the partitions again.
    """
    inputs = inspect_dates(lake, dates) if inputs is None else inputs
    inputs = {run_date: inputs[run_date] for run_date in dates if run_date in inputs}
    for run_date, summary in inputs.items():
        if summary.drifted_file:
            raise ValueError(
                f"unexpected header in {lake.raw_folder(run_date)}/{summary.drifted_file}"
            )
    fallback_dates = [
        run_date
        for run_date, summary in inputs.items()
        if summary.has_misnamed_file or summary.problem
    ]
    lines_df = _scan_data_lines(lake, sorted(inputs.keys() - fallback_dates))
    if fallback_dates:
        lines_df = lines_df.union(
            read_raw_feed(lake, fallback_dates, _get_blank_chars(lake)).lines.select(
                "dt", "line"
            )
        )
    cells_df = with_columns_evaluated_once(lines_df, cells=split_cells(F.col("line")))
    event_id, category, raw_amount = (
        cell_at(F.col("cells"), index) for index in range(len(EVENT_SCHEMA))
    )
    amount = (
        parse_number(raw_amount) if strict_numbers else raw_amount.try_cast("double")
    )
    return cells_df.select("dt", event_id, category, amount).toDF(
        *DATED_EVENT_SCHEMA.names
    )


def read_raw_feed(lake: Lake, dates: list[str], blank_chars: str = " ") -> CsvFeed:
    """Read the dates' landed files line by line, skipping lines of only ``blank_chars``.

    Large files are split into blocks. If a date has a file whose name would mislead Spark, such
    as plain text named ``.gz``, each of that date's files is instead streamed by a single task.
    """
    files_df = materialize(
        _list_entries_with_headers(lake, dates, blank_chars).filter(~F.col("is_folder"))
    )
    fallback_dates = distinct_dates(
        files_df.filter("is_misnamed OR problem IS NOT NULL")
    )
    text_df = _scan(
        lake, sorted(set(dates).difference(fallback_dates)), **_TEXT_READ_OPTIONS
    )
    file_name = decoded(F.col("_metadata.file_name")).alias("file_name")
    positioned_df = select_lines_with_position(
        text_df, _get_date_column(text_df), file_name
    )
    if fallback_dates:
        fallback_df = read_lines(files_df.filter(date_filter(fallback_dates)), lake.raw)
        positioned_df = positioned_df.union(
            fallback_df.select(
                *_extract_date_and_file_name(), F.lit(0), "line_no", "line"
            )
        )
    lines_df = lookup_join(
        assign_line_numbers(positioned_df, ["dt", "file_name"]),
        files_df,
        ["dt", "file_name"],
    )
    is_non_blank = F.ltrim("line", F.lit(blank_chars)) != ""
    data_lines_df = lines_df.filter(
        (F.col("line_no") > F.col("header_line_no")) & is_non_blank
    )
    return CsvFeed(
        files_df.select("dt", "file_name", "size_bytes", "names"),
        data_lines_df.select("dt", "file_name", "names", "line_no", "line"),
    )


def write_raw_events(lake: Lake, events_df: DataFrame) -> DataFrame:
    """Write events as CSV, overwriting the raw partitions of the dates in ``events_df``.

    Multiline cells are not supported, so rows with a line break are rejected and returned.
    """
    output_df = events_df.select(*DATED_EVENT_SCHEMA.names)
    is_multiline = _has_line_break("event_id") | _has_line_break("category")
    write_balanced(
        output_df.filter(~is_multiline), lake.raw, "dt", **_CSV_WRITE_OPTIONS
    )
    return output_df.filter(is_multiline)


def _has_line_break(column: str) -> Column:
    text = F.col(column)
    return text.isNotNull() & (text.contains("\n") | text.contains("\r"))


def _get_blank_chars(lake: Lake) -> str:
    return " " if lake.tabs_are_data else _CONTROLS_AND_SPACE


def _extract_date_and_file_name() -> tuple[Column, Column]:
    partition_date = F.regexp_extract("object_path", "^dt=([^/]+)", 1).cast("date")
    return partition_date.alias("dt"), F.substring_index("object_path", "/", -1).alias(
        "file_name"
    )


def _list_entries_with_headers(
    lake: Lake, dates: list[str], blank_chars: str
) -> DataFrame:
    """List the dates' non-hidden files and subfolders, including each file's header."""
    partition_date, file_name = _extract_date_and_file_name()
    listing_df = list_objects(
        lake.spark, lake.raw, [f"dt={run_date}" for run_date in sorted(set(dates))]
    )
    first_lines_df = with_first_line(
        listing_df.filter(~is_hidden(file_name)), lake.raw, blank_chars
    )
    headers_df = first_lines_df.select(
        "*",
        partition_date,
        file_name,
        parse_header_names(F.col("first_line")).alias("names"),
    )
    return headers_df.withColumnRenamed("first_line_no", "header_line_no").drop(
        "first_line"
    )


def _scan_data_lines(lake: Lake, dates: list[str]) -> DataFrame:
    """Return ``dt`` and ``line`` for each data line. All files must have the expected header."""
    lines_df = (
        _scan(lake, dates, **_DATA_LINE_READ_OPTIONS)
        .toDF("line", "dt")
        .select("dt", "line")
    )
    if not lake.tabs_are_data:
        return lines_df
    # The CSV reader always skips lines of control characters, so recover them with a text scan.
    text_df = _scan(lake, dates, **_TEXT_READ_OPTIONS)
    line = F.col("value")
    was_skipped = (
        (line < "!")
        & ~is_blank(line)
        & (F.ltrim(line, F.lit(_CONTROLS_AND_SPACE)) == "")
    )
    return lines_df.union(
        text_df.filter(was_skipped).select(_get_date_column(text_df), line)
    )


def _get_date_column(text_df: DataFrame) -> Column:
    # With no input files, partition discovery does not add the date column.
    return (
        (F.col("dt") if "dt" in text_df.columns else F.lit(None))
        .cast("date")
        .alias("dt")
    )


def _scan(lake: Lake, dates: list[str], **options) -> DataFrame:
    folders = [
        lake.raw_folder(run_date)
        for run_date in sorted(set(dates).intersection(list_raw_dates(lake)))
    ]
    if folders:
        options["basePath"] = lake.raw
    return lake.spark.read.load(folders, **_SCAN_OPTIONS, **options)
