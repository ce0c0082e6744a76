"""Landing, validating, converting and writing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.filesystem import MIB, Folder
from dailylake.functions.dates import build_date_spine
from dailylake.functions.sums import stable_sum
from dailylake.operators import csv_checks
from dailylake.plans import csv_export, csv_ingest, file_sizing
from dailylake.plans.word_count import count_words, write_texts
from dailylake.queries import sql_parts as sql
from dailylake.scratch import new_scratch_path
from dailylake.sources.lake import Lake
from dailylake.sources.raw import read_raw_events
from dailylake.sources.tables import load, get_table_path
from dailylake.sources.uploads import (
    CsvFeed,
    land,
    build_upload_feed,
    compute_upload_sizes,
)


def land_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest upload of each file and return the size and MD5 of every stored file.

    The raw layer stores files unchanged, including malformed, hidden and empty ones, so that any
    date can be reprocessed. The sizes and checksums let a producer verify what arrived.
    """
    return land(Lake.temporary(spark), load(spark, data_dir, "event_files"))


LAND_UPLOADS_SQL = """
SELECT dt, file_name, upload_id, count(*) OVER same_name AS n_uploads,
    strlen(csv_text) AS size_bytes, md5(csv_text) AS content_md5
FROM event_files WINDOW same_name AS (PARTITION BY dt, file_name)
QUALIFY upload_id = max(upload_id) OVER same_name
"""


def ingest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day has raw input, with its file, byte and data line counts.

    Missing input is cheaper to detect here than at the quality gate. Hidden files do not count as
    input; a file without data lines does, and can be spotted from the counts.
    """
    uploads = load(spark, data_dir, "event_files")
    return csv_checks.input_summary(
        compute_upload_sizes(uploads), build_date_spine(uploads, "dt")
    )


INGEST_CHECK_SQL = f"""
WITH {sql.CSV_FILES_AND_LINES}, {sql.calendar("min(dt)", "max(dt)", "event_files")}
SELECT run_date, count(file_name) > 0 AS has_input, count(file_name) AS n_files,
    coalesce(sum(strlen(csv_text)), 0)::BIGINT AS n_bytes,
    (SELECT count(*) FROM lines WHERE lines.dt::VARCHAR = run_date) AS n_data_lines
FROM calendar LEFT JOIN files USING (dt) GROUP BY run_date
"""


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw file's header with the expected schema.

    Fields are read by position, so swapped columns would silently produce wrong totals. The
    status is 'ok', 'empty', 'missing columns', 'extra columns' or 'reordered'.
    """
    return csv_checks.header_report(_load_csv_feed(spark, data_dir).files)


CSV_HEADER_DRIFT_SQL = f"""
WITH {sql.CSV_FILES_AND_LINES}, compared AS (
    SELECT *, list_filter(
        ['amount', 'category', 'event_id'], lambda name: NOT list_contains(header, name)) AS absent
    FROM files
)
SELECT dt, file_name,
    CASE WHEN header IS NULL THEN 'empty' WHEN header_ok THEN 'ok'
        WHEN len(absent) > 0 THEN 'missing columns' WHEN len(header) > 3 THEN 'extra columns'
        ELSE 'reordered' END AS status,
    coalesce(len(header), 0)::INT AS n_columns,
    CASE WHEN status = 'missing columns' THEN array_to_string(absent, ',') END AS missing_names
FROM compared
"""


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small CSV files into typed Parquet partitioned by date, and read it back.

    Downstream jobs then open a few files instead of thousands. Every data line becomes a row, with
    null for unparseable fields; files with header drift go to a quarantine table.
    """
    lake = Lake.temporary(spark)
    csv_ingest.compact(lake, _load_csv_feed(spark, data_dir))
    return csv_ingest.typed_rows_table(lake).read()


CSV_TO_PARQUET_SQL = f"""
WITH {sql.CSV_FILES_AND_LINES}
SELECT dt, file_name, event_id, category, amount FROM lines WHERE header_ok
"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid lines and quarantine malformed ones; return the latter with location and reason.

    A permissive reader silently turns such lines into nulls. The file name, line number and raw
    line let the producer correct them.
    """
    lake = Lake.temporary(spark)
    csv_ingest.separate(lake, _load_csv_feed(spark, data_dir))
    return csv_ingest.quarantined_lines_table(lake).read()


CSV_QUARANTINE_SQL = f"""
WITH {sql.CSV_FILES_AND_LINES}
SELECT dt, file_name, line_no::INT AS line_no, reason, line AS raw_line
FROM lines WHERE header_ok AND reason IS NOT NULL
"""


def csv_drift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals, resolving columns by name in files with reordered or extra columns.

    This recovers a date blocked by header drift without waiting for a redelivery. Files in which
    one of the three required columns is missing or duplicated go to a quarantine table.
    """
    lake = Lake.temporary(spark)
    csv_ingest.stage_by_name(lake, _load_csv_feed(spark, data_dir))
    return lake.staging.read()


_LINES_READABLE_BY_NAME = """
FROM lines
WHERE list_sort(list_filter(header, lambda name: name IN ('amount', 'category', 'event_id')))
    = ['amount', 'category', 'event_id']"""

CSV_DRIFT_REPAIR_SQL = f"""
WITH {sql.CSV_FILES_AND_LINES}, {sql.build_dedup_cte(_LINES_READABLE_BY_NAME)}, {sql.DEDUPED_TOTALS}
SELECT * FROM totals
"""


def csv_export_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as CSV to daily raw partitions, and read them back.

    This turns another system's table into input for the daily batch. Values round-trip unchanged,
    except that empty strings become null. Rows with a line break in a field are quarantined.
    """
    lake = Lake.temporary(spark)
    dates = csv_export.export(lake, load(spark, data_dir, "raw_events"))
    return read_raw_events(lake, dates, strict_numbers=False)


CSV_EXPORT_SLICES_SQL = r"""
SELECT dt, nullif(event_id, '') AS event_id, nullif(category, '') AS category, amount
FROM raw_events WHERE NOT regexp_matches(concat(event_id, category), '[\r\n]')
"""


def sized_partition_write(
    spark: SparkSession, data_dir: str, max_file_bytes: int = 256 * MIB
) -> DataFrame:
    """Write the events by date in size-limited files and return statistics for each partition.

    Small files slow down every reader, and one huge file limits a date to a single task. A large
    partition gets files of up to ``max_file_bytes``; a small one gets exactly one file.
    """
    events = load(spark, data_dir, "raw_events")
    table = Lake.temporary(spark).table("typed/events", events.schema)
    source_bytes = Folder(spark, get_table_path(data_dir, "raw_events")).size_bytes()
    file_sizing.write_sized_files(events, table, source_bytes, max_file_bytes)
    agg_exprs = F.count("*").alias("n_rows"), stable_sum("amount").alias("total")
    return (
        table.read()
        .groupBy("dt")
        .agg(*agg_exprs)
        .join(file_sizing.file_statistics(table), "dt")
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to text files and count their words.

    It needs no schema or lake, which makes it a smoke test for a new cluster. Words are split on
    spaces, tabs, form feeds and line breaks; case and punctuation are preserved.
    """
    scratch_dir = new_scratch_path(spark, "words")
    write_texts(load(spark, data_dir, "documents"), "text", f"{scratch_dir}/input")
    return count_words(spark, f"{scratch_dir}/input", f"{scratch_dir}/output")


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
"""


def _load_csv_feed(spark: SparkSession, data_dir: str) -> CsvFeed:
    return build_upload_feed(load(spark, data_dir, "event_files"))
