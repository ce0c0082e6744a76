"""Uploads: CSV files delivered as table rows, each holding the full text of one file."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.filesystem import MIB
from dailylake.functions.csv_cells import parse_header_names, is_blank
from dailylake.functions.evaluation import with_columns_evaluated_once
from dailylake.functions.text import is_hidden
from dailylake.scratch import materialize
from dailylake.session import file_writing_settings, scoped_settings
from dailylake.sources.lake import Lake
from dailylake.sources.objects import write_objects

_BYTE_ORDER_MARK = chr(0xFEFF)
_NON_BLANK_LINE_PATTERN = r"(?<![^\n]) *+[^\n]++"
_LEADING_BLANKS_PATTERN = r"\A[ \n]*+"
_LINES_PER_CHUNK = 10_000


class CsvFeed(NamedTuple):
    """The non-hidden CSV files for a set of dates, independent of where they are stored.

    ``files`` has dt, file_name, size_bytes and names, the lower-cased header cells (null for a
    file without a header). ``lines`` has dt, file_name, names, line_no and line for each
    non-blank line after the header; line_no is 1-based and counts every line in the file.
    """

    files: DataFrame
    lines: DataFrame


def get_latest_uploads(uploads: DataFrame, **columns: Column) -> DataFrame:
    """Return the latest upload_id, its ``columns`` and n_uploads for each date and file name.

    The columns are evaluated before the shuffle, so file text is shuffled only if requested.
    """
    return uploads.groupBy("dt", "file_name").agg(
        F.max("upload_id").alias("upload_id"),
        F.count("*").alias("n_uploads"),
        *(
            F.max_by(column, "upload_id").alias(name)
            for name, column in columns.items()
        ),
    )


def compute_upload_sizes(uploads: DataFrame) -> DataFrame:
    """Compute size_bytes and n_data_lines for the latest upload of each non-hidden file."""
    data_line_count = (
        F.regexp_count(_normalize_text(), F.lit(_NON_BLANK_LINE_PATTERN)) - 1
    )
    sizes_df = _get_visible_uploads(
        uploads, size_bytes=_size(), n_data_lines=F.greatest(data_line_count, F.lit(0))
    )
    return sizes_df.drop("upload_id")


def build_upload_feed(
    uploads: DataFrame, long_file_bytes: int = MIB, with_ids: bool = False
) -> CsvFeed:
    """Build the feed that landing these uploads would produce, directly from the table.

    Large files are chunked and repartitioned across tasks; other files need no further shuffle.
    ``with_ids`` adds the upload_id to files and lines.
    """
    files_df = _get_visible_uploads(
        uploads, size_bytes=_size(), header=_extract_header(_normalize_text())
    )
    files_df = files_df.withColumn("names", parse_header_names(F.col("header"))).drop(
        "header"
    )
    text_df = _get_visible_uploads(uploads, text=_normalize_text())
    is_large = F.octet_length("text") > long_file_bytes
    large_file_chunks_df = _pieces(text_df.filter(is_large)).repartition(
        "dt", "file_name", "offset"
    )
    feed = CsvFeed(
        files_df,
        _extract_data_lines(
            _pieces(text_df.filter(~is_large)).union(large_file_chunks_df)
        ),
    )
    return feed if with_ids else CsvFeed(*(df.drop("upload_id") for df in feed))


def land(lake: Lake, uploads: DataFrame) -> DataFrame:
    """Write the latest upload of each file to its date's raw partition, byte for byte.

    Other files in the partition are unchanged. Returns one row per file, with the size
    and MD5 of the stored content.
    """
    file_name = F.col("file_name")
    is_unsafe_name = file_name.contains("/") | file_name.isin("", ".", "..")
    unsafe_name_error = F.raise_error(F.concat(F.lit("not a file name: "), file_name))
    validated_name = F.when(is_unsafe_name, unsafe_name_error).otherwise(file_name)
    files_df = get_latest_uploads(uploads, content=F.col("csv_text").cast("binary"))
    files_df = files_df.withColumn(
        "object_path", F.concat(F.lit("dt="), "dt", F.lit("/"), validated_name)
    )
    with scoped_settings(uploads.sparkSession, file_writing_settings(16 * MIB)):
        return materialize(write_objects(files_df, lake.raw).drop("object_path"))


def _get_visible_uploads(uploads: DataFrame, **columns: Column) -> DataFrame:
    latest_df = get_latest_uploads(uploads.filter(~is_hidden("file_name")), **columns)
    return latest_df.select("dt", "file_name", "upload_id", *columns)


def _size() -> Column:
    return F.octet_length("csv_text").cast("long")


def _normalize_text() -> Column:
    """Strip the byte-order mark and normalize line endings to LF."""
    text = F.col("csv_text")
    text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )


def _extract_header(text: Column) -> Column:
    return F.regexp_substr(text, F.lit(_NON_BLANK_LINE_PATTERN))


def _pieces(text_df: DataFrame) -> DataFrame:
    """Split files into chunks of ``lines``, each with its ``offset`` and the file's header."""
    text, offset = F.col("text"), F.col("offset")
    files_df = with_columns_evaluated_once(
        text_df,
        names=parse_header_names(_extract_header(text)),
        header_index=F.regexp_count(
            F.regexp_extract(text, _LEADING_BLANKS_PATTERN, 0), F.lit("\n")
        ),
        lines=F.split(text, "\n"),
    )
    offsets = F.sequence(F.lit(0), F.array_size("lines") - 1, F.lit(_LINES_PER_CHUNK))
    chunks_df = files_df.drop("text").withColumn("offset", F.explode(offsets))
    return chunks_df.withColumn("lines", F.slice("lines", offset + 1, _LINES_PER_CHUNK))


def _extract_data_lines(chunks_df: DataFrame) -> DataFrame:
    line_index = F.col("offset") + F.col("place")
    line = F.col("line")
    lines_df = chunks_df.select("*", F.posexplode("lines").alias("place", "line"))
    return lines_df.filter(
        (line_index > F.col("header_index")) & ~is_blank(line)
    ).select(
        "dt", "file_name", "upload_id", "names", (line_index + 1).alias("line_no"), line
    )
