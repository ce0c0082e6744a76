"""Audits of a multi-dataset lake, based on its object listing."""

from pyspark.sql import DataFrame, SparkSession

from dailylake.queries import sql_parts as sql
from dailylake.queries.batch import create_lake_with_curated
from dailylake.reports import listing
from dailylake.sources.tables import load


def pending_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the datasets and dates with raw input but no up-to-date published result.

    These are the dates to backfill. A date is 'unpublished' if it has no success marker, and has
    'late input' if a raw file is newer than its marker.
    """
    return listing.dates_to_run(load(spark, data_dir, "lake_objects"))


PENDING_DATES_SQL = f"""
WITH {sql.PARTITION_FILES}, inputs AS (
    SELECT dataset, run_date, count(*) AS n_files, sum(size_bytes)::BIGINT AS n_bytes,
        max(updated_at) AS newest_input_at
    FROM files WHERE layer = 'raw' AND is_data GROUP BY ALL
), markers AS (SELECT dataset, run_date, updated_at AS marked_at FROM files WHERE is_marker)
SELECT dataset, run_date, if(marked_at IS NULL, 'unpublished', 'late input') AS reason,
    n_files, n_bytes, newest_input_at, marked_at
FROM inputs LEFT JOIN markers USING (dataset, run_date)
WHERE marked_at IS NULL OR marked_at < newest_input_at
"""


def input_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each dataset's raw input, which :func:`pending_dates` cannot detect.

    Returns one row per range of consecutive missing days between the first and last day with input.
    """
    return listing.missing_input(load(spark, data_dir, "lake_objects"))


INPUT_GAPS_SQL = f"""
WITH {sql.PARTITION_FILES}, days AS (
    SELECT DISTINCT dataset, try_cast(run_date AS DATE) AS day
    FROM files WHERE layer = 'raw' AND is_data
)
SELECT dataset, earlier.day + 1 AS first_date, min(later.day) - 1 AS last_date,
    (last_date - earlier.day)::INT AS n_days
FROM days earlier JOIN days later USING (dataset) WHERE later.day > earlier.day
GROUP BY dataset, earlier.day HAVING n_days > 0
"""


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the files of each staged and curated partition should be merged or split.

    The target is 128 to 256 MiB per file, and ``target_files`` is the number of files a rewrite
    should produce.
    """
    return listing.file_size_advice(load(spark, data_dir, "lake_objects"))


SMALL_FILE_REPORT_SQL = f"""
WITH {sql.PARTITION_FILES}
SELECT layer, dataset, run_date, count(*) AS n_files, sum(size_bytes)::BIGINT AS n_bytes,
    count(*) FILTER (size_bytes < 2 ^ 27) AS n_small,
    count(*) FILTER (size_bytes > 2 ^ 28) AS n_large,
    greatest(1, ceil(n_bytes / 2 ^ 28))::BIGINT AS target_files,
    CASE WHEN n_files > 1 AND n_files > ceil(n_bytes / 2 ^ 27) THEN 'merge'
        WHEN n_large > 0 THEN 'split' ELSE 'keep' END AS advice
FROM files WHERE layer <> 'raw' AND is_data GROUP BY layer, dataset, run_date
"""


def marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each curated partition's data is consistent with its success marker.

    Consumers rely on the marker alone. This finds publishes that stopped before writing it,
    markers on empty partitions, and data modified after the marker was written.
    """
    return listing.marker_findings(load(spark, data_dir, "lake_objects"))


MARKER_AUDIT_SQL = f"""
WITH {sql.PARTITION_FILES}
SELECT dataset, run_date, count(*) FILTER (is_data) AS n_files,
    coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS n_bytes,
    max(updated_at) FILTER (is_marker) AS marked_at,
    CASE WHEN marked_at IS NULL THEN 'unmarked' WHEN n_files = 0 THEN 'marked but empty'
        WHEN max(updated_at) > marked_at THEN 'changed after marker' ELSE 'sound' END AS finding
FROM files WHERE layer = 'curated' AND (is_data OR is_marker) GROUP BY dataset, run_date
"""


def live_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marker audit on a restored curated table, using Spark to list the files.

    This suits object stores with no inventory report: tasks list the directories level by level.
    """
    findings = listing.marker_findings(
        listing.list_lake(create_lake_with_curated(spark, data_dir))
    )
    return findings.select("dataset", "run_date", "finding")


LIVE_MARKER_AUDIT_SQL = """
SELECT 'agg_by_category' AS dataset, run_date,
    CASE WHEN count(marked_at) = 0 THEN 'unmarked' WHEN count(cnt) = 0 THEN 'marked but empty'
        ELSE 'sound' END AS finding
FROM curated_agg FULL JOIN publish_markers USING (run_date) GROUP BY run_date
"""


def staging_cleanup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged copies and orphaned files from aborted writes that are safe to delete.

    A staged copy qualifies if its date was published after it was written. Objects from the last
    24 hours are excluded, as they may belong to a running job. Nothing is deleted.
    """
    return listing.removable_objects(load(spark, data_dir, "lake_objects"))


STAGING_CLEANUP_LIST_SQL = f"""
WITH {sql.PARTITION_FILES}, staged AS (
    SELECT *, max(updated_at) OVER (PARTITION BY dataset, run_date) AS newest
    FROM files WHERE layer = 'staging'
), copies AS (
    SELECT staged.object_path
    FROM staged JOIN (FROM files WHERE is_marker) marker USING (dataset, run_date)
        SEMI JOIN (FROM files WHERE layer = 'curated' AND is_data) USING (dataset, run_date)
    WHERE marker.updated_at >= newest
), candidates AS (
    SELECT object_path, size_bytes, CASE
        WHEN regexp_matches(object_path, '/[_.][^/]*/') THEN 'leftover'
        WHEN object_path IN (FROM copies) THEN 'published' END AS reason
    FROM lake_objects
    WHERE regexp_matches(object_path, '^(staging|curated)/')
        AND updated_at <= (SELECT max(updated_at) - INTERVAL 24 HOUR FROM lake_objects)
)
SELECT * FROM candidates WHERE reason IS NOT NULL
"""
