"""Queries that run each streaming job to completion on a table replayed in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from dailylake.plans import daily
from dailylake.queries import sql_parts as sql
from dailylake.schemas import DATED_EVENT_SCHEMA
from dailylake.sources.lake import Lake
from dailylake.sources.tables import TABLE_SCHEMAS, get_table_path
from dailylake.streaming import exactly_once, monitors, totals, uploads
from dailylake.streaming.feeds import replay_table_as_stream


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return the deduplicated daily totals.

    Staging is updated after every micro-batch, so totals are available before the nightly run. The
    final totals match the daily batch job regardless of arrival order.
    """
    lake = Lake.temporary(spark)
    totals.keep_staged(lake, _replay_events(spark, data_dir)).awaitTermination()
    return lake.staging.read()


STREAM_DAILY_TOTALS_SQL = (
    f"WITH {sql.DEDUPED_EVENTS}, {sql.DEDUPED_TOTALS} SELECT * FROM totals"
)


def stream_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish continuously and return each date's latest status and curated metrics.

    Data must still pass the quality gate to reach curated. A date that fails after a later
    micro-batch keeps its last published rows, but is reported here with null metrics.
    """
    lake = Lake.temporary(spark)
    totals.keep_published(lake, _replay_events(spark, data_dir)).awaitTermination()
    return daily.status_report(lake, totals.read_latest_statuses(lake))


STREAM_GATED_PUBLISH_SQL = f"""
WITH {sql.DEDUPED_EVENTS}, {sql.DEDUPED_TOTALS}, {sql.PASSING_TOTALS}, figures AS (
    SELECT run_date, count(*) AS n_categories, sum(cnt)::BIGINT AS n_events, sum(total) AS total
    FROM passing GROUP BY run_date
)
SELECT run_date, CASE WHEN n_events IS NOT NULL THEN 'published'
    WHEN run_date IN (SELECT run_date FROM totals) THEN 'null rate' ELSE 'zero rows' END AS status,
    n_categories, n_events, total
FROM (SELECT DISTINCT dt::VARCHAR AS run_date FROM raw_events) LEFT JOIN figures USING (run_date)
"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads and summarize the ingested and quarantined data per date.

    Producers get feedback on invalid lines as they upload. A newer upload of a file replaces the
    older upload's rows, even if they arrive out of order.
    """
    lake = Lake.temporary(spark)
    uploads.ingest_uploads(
        lake, _replay_table(spark, data_dir, "event_files")
    ).awaitTermination()
    return uploads.summarize_ingestion(lake)


STREAM_CSV_INGEST_SQL = f"""
WITH {sql.CSV_FILES_AND_LINES}, by_file AS (
    SELECT dt, count(*) AS n_files, count(*) FILTER (NOT header_ok) AS n_drifted
    FROM files GROUP BY dt
), by_line AS (
    SELECT dt, count(*) - count(reason) AS good, count(reason) AS bad,
        sum(amount) FILTER (reason IS NULL) AS total
    FROM lines WHERE header_ok GROUP BY dt
)
SELECT dt, n_files, n_drifted, coalesce(good, 0) AS n_good, coalesce(bad, 0) AS n_bad, total
FROM by_file LEFT JOIN by_line USING (dt)
"""


def stream_dedup_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events into an append-only table, deduplicated per date, and return it.

    Consumers can read it incrementally without deduplicating. Each event keeps the values from the
    first micro-batch that contains it.
    """
    lake = Lake.temporary(spark)
    exactly_once.append_new_events(
        lake, _replay_events(spark, data_dir)
    ).awaitTermination()
    return exactly_once.get_appended_events_table(lake).read()


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late rows, null keys and the top category for each arrival hour.

    This surfaces upstream failures within the hour instead of when the nightly quality gate
    fails.
    """
    lake = Lake.temporary(spark)
    monitors.monitor_arrivals(
        lake, _replay_table(spark, data_dir, "raw_events")
    ).awaitTermination()
    return monitors.get_hourly_arrivals_table(lake).read().drop("dt")


STREAM_ARRIVAL_MONITOR_SQL = """
WITH arrivals AS (SELECT *, date_trunc('hour', landed_at) AS hour_start FROM raw_events),
tops AS (
    SELECT hour_start, category AS top_category, count(*) AS top_rows
    FROM arrivals WHERE category IS NOT NULL GROUP BY hour_start, category
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY top_rows DESC, category) = 1
)
SELECT hour_start, count(*) AS n_rows, count(*) FILTER (landed_at >= dt + INTERVAL 1 DAY) AS n_late,
    count(*) - count(event_id) AS n_null_id, count(*) - count(category) AS n_null_category,
    top_category, top_rows / n_rows AS top_share
FROM arrivals LEFT JOIN tops USING (hour_start) GROUP BY hour_start, top_category, top_rows
"""


def stream_stage_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report task durations per stage and flag stages with a straggler task.

    Skew is detected while the application is still running. The longest task is compared with the
    mean of the others, which unlike a median does not require storing every duration.
    """
    lake = Lake.temporary(spark)
    monitors.monitor_stages(
        lake, _replay_table(spark, data_dir, "event_log_lines")
    ).awaitTermination()
    return monitors.read_running_stages(lake)


STREAM_STAGE_SKEW_SQL = f"""
WITH {sql.LOG_EVENTS_AND_TASKS}
SELECT log_name, stage_id, stage_attempt, count(*) AS n_tasks, sum(duration_ms)::BIGINT AS sum_ms,
    max(duration_ms) AS max_ms,
    n_tasks > 1 AND max_ms > 3 * (sum_ms - max_ms) / (n_tasks - 1) AS skewed
FROM tasks GROUP BY log_name, stage_id, stage_attempt
"""


def _replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay_table_as_stream(
        spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name]
    )


def _replay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table_as_stream(
        spark, get_table_path(data_dir, "raw_events"), DATED_EVENT_SCHEMA
    )
