"""The daily batch and its steps: single-date runs, backfills, restarts and reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.functions.dates import date_range, distinct_dates, is_late, date_filter
from dailylake.operators.aggregate import daily_totals
from dailylake.operators.compare import summarize_by_date
from dailylake.plans import daily, upsert, variants
from dailylake.plans.outcomes import Outcome, outcomes_to_dataframe, get_passing_dates
from dailylake.plans.restore import restore_curated, restore_staging
from dailylake.queries import sql_parts as sql
from dailylake.scratch import materialize
from dailylake.sources.lake import Lake
from dailylake.sources.raw import list_raw_dates
from dailylake.sources.tables import load, load_with_inferred_schema
from dailylake.sources.uploads import land

START_DATE = "2026-06-01"


def daily_batch(
    spark: SparkSession,
    data_dir: str,
    run_date: str = START_DATE,
    salt: int = 1,
    max_null_rate: float = 0.0,
) -> DataFrame:
    """Process one logical date from uploaded CSV files to curated and return the published rows.

    This is the nightly job. It returns one row per category, or no rows if any step fails, so
    consumers never see totals from a faulty batch.
    """
    lake = Lake.temporary(spark)
    land(lake, load(spark, data_dir, "event_files").filter(date_filter([run_date])))
    daily.run(lake, [run_date], salt, max_null_rate)
    return lake.published()


DAILY_BATCH_SQL = f"""
WITH {sql.CSV_WITHOUT_CONTROL_LINES}, {sql.build_dedup_cte("FROM lines")},
    {sql.DEDUPED_TOTALS}, {sql.PASSING_TOTALS}
SELECT * FROM passing
WHERE run_date = '{START_DATE}'
    AND run_date NOT IN (SELECT dt::VARCHAR FROM files WHERE NOT header_ok)
"""


def daily_batch_catchup(
    spark: SparkSession, data_dir: str, start: str = START_DATE
) -> DataFrame:
    """Process every date from ``start`` to the latest with uploads and report each date's status.

    After an outage, all pending dates are batched into the same few Spark jobs. Every date gets a
    status; only published dates have metrics, read back from curated. Only spaces count as blank
    here: a tab-only line is parsed as an event with a null category, which fails its date.
    """
    lake = Lake.temporary(spark, tabs_are_data=True)
    land(lake, load(spark, data_dir, "event_files").filter(F.col("dt") >= start))
    raw_dates = list_raw_dates(lake)
    outcomes = daily.run(lake, date_range(start, raw_dates[-1]) if raw_dates else [])
    return daily.status_report(lake, outcomes_to_dataframe(spark, outcomes))


DAILY_BATCH_CATCHUP_SQL = f"""
WITH {sql.CSV_FILES_AND_LINES}, {sql.build_dedup_cte("FROM lines")},
    {sql.calendar(f"'{START_DATE}'", "max(dt)", "event_files")},
statuses AS (
    SELECT dt, run_date, CASE
        WHEN dt NOT IN (SELECT dt FROM files) THEN 'no input'
        WHEN dt IN (SELECT dt FROM files WHERE NOT header_ok) THEN 'header drift'
        WHEN dt NOT IN (SELECT dt FROM kept) THEN 'zero rows'
        WHEN dt IN (SELECT dt FROM kept WHERE category IS NULL) THEN 'null rate'
        ELSE 'published' END AS status
    FROM calendar
), figures AS (
    SELECT dt, 'published' AS status, count(DISTINCT category) AS n_categories,
        count(*) AS n_events, sum(amount) AS total
    FROM kept GROUP BY dt
)
SELECT run_date, status, n_categories, n_events, total
FROM statuses LEFT JOIN figures USING (dt, status)
"""


def aggregate_to_staging(
    spark: SparkSession, data_dir: str, salt: int = 1
) -> DataFrame:
    """Overwrite the staging partition of every raw date and return the full staging table.

    Dates absent from the events are unchanged. A date whose events all have null IDs is emptied,
    so stale rows cannot be mistaken for new ones. Nothing is validated or published yet.
    """
    lake = Lake.temporary(spark)
    restore_staging(lake, load(spark, data_dir, "staged_agg"))
    events = load(spark, data_dir, "raw_events")
    daily.stage(lake, events, distinct_dates(events), salt)
    return lake.staging.read()


AGGREGATE_TO_STAGING_SQL = f"""
WITH {sql.DEDUPED_EVENTS}, {sql.DEDUPED_TOTALS}
SELECT * FROM totals
UNION ALL BY NAME
SELECT * FROM staged_agg WHERE run_date NOT IN (SELECT dt::VARCHAR FROM raw_events)
"""


def validate_staging(
    spark: SparkSession, data_dir: str, max_null_rate: float = 0.0
) -> DataFrame:
    """Return quality gate metrics and verdicts for each day from the first to last staged date.

    Empty dates also get a verdict, since a gap is a failure. The null rate is the fraction of
    staged rows, not events, with a null category.
    """
    lake = Lake.temporary(spark)
    restore_staging(lake, load_with_inferred_schema(spark, data_dir, "staged_agg"))
    staged_dates = lake.staging.partitions()
    dates = date_range(staged_dates[0], staged_dates[-1]) if staged_dates else []
    outcomes = outcomes_to_dataframe(spark, daily.validate(lake, dates, max_null_rate))
    return outcomes.select(
        "run_date", "n_rows", "null_rate", F.col("status").alias("verdict")
    )


VALIDATE_STAGING_SQL = f"""
WITH {sql.calendar("min(run_date)", "max(run_date)", "staged_agg")}
SELECT run_date, count(cnt) AS n_rows,
    (n_rows - count(category)) / nullif(n_rows, 0) AS null_rate,
    CASE WHEN n_rows = 0 THEN 'zero rows' WHEN null_rate > 0 THEN 'null rate' ELSE 'passed' END
        AS verdict
FROM calendar LEFT JOIN staged_agg USING (run_date) GROUP BY run_date
"""


def publish_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote staged dates that pass the quality gate; return all published rows and their origin.

    The origin is 'promoted' for newly replaced dates and 'kept' for other published dates, which
    shows that a date that fails validation retains its existing data.
    """
    lake = create_lake_with_curated(spark, data_dir)
    restore_staging(lake, load_with_inferred_schema(spark, data_dir, "staged_agg"))
    return _read_published_with_origin(
        lake, daily.publish(lake, lake.staging.partitions()), "promoted"
    )


def _build_republish_sql(totals: str, origin: str) -> str:
    return f"""
WITH {totals}, {sql.PASSING_TOTALS}, {sql.PUBLISHED_TOTALS}
SELECT *, '{origin}' AS origin FROM passing
UNION ALL BY NAME
SELECT *, 'kept' AS origin FROM marked WHERE run_date NOT IN (SELECT run_date FROM passing)
"""


PUBLISH_STAGING_SQL = _build_republish_sql("totals AS (FROM staged_agg)", "promoted")


def backfill_range(
    spark: SparkSession, data_dir: str, start: str = START_DATE, end: str = "2026-06-30"
) -> DataFrame:
    """Backfill a date range in the curated table; dates that fail retain their existing data.

    Use this after correcting the input or the logic: already published dates are reprocessed too.
    Returns all published rows, with the origin 'backfilled' or 'kept'.
    """
    lake = create_lake_with_curated(spark, data_dir)
    outcomes = daily.run_from_events(
        lake, load(spark, data_dir, "raw_events"), date_range(start, end)
    )
    return _read_published_with_origin(lake, outcomes, "backfilled")


BACKFILL_RANGE_SQL = _build_republish_sql(
    sql.build_dedup_cte(
        f"FROM raw_events WHERE dt BETWEEN '{START_DATE}' AND '2026-06-30'"
    )
    + f", {sql.DEDUPED_TOTALS}",
    "backfilled",
)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw dates that have no success marker, leaving published dates untouched.

    A partially written date has no marker, so it is treated as unprocessed and overwritten.
    Returns all published rows, with the origin 'resumed' or 'kept'.
    """
    lake = create_lake_with_curated(spark, data_dir)
    events = load(spark, data_dir, "raw_events")
    outcomes = daily.run_from_events(
        lake, events, daily.unfinished(lake, distinct_dates(events))
    )
    return _read_published_with_origin(lake, outcomes, "resumed")


RESUME_AFTER_STOP_SQL = _build_republish_sql(
    sql.build_dedup_cte(
        "FROM raw_events WHERE dt NOT IN (SELECT run_date::DATE FROM publish_markers)"
    )
    + f", {sql.DEDUPED_TOTALS}",
    "resumed",
)


def rerun_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all dates twice on one lake; return counts and a digest of curated after each run.

    Matching digests for both runs of a date show that the batch is idempotent, so retries and
    duplicate runs are safe.
    """
    lake = Lake.temporary(spark)
    events = load(spark, data_dir, "raw_events")
    dates = distinct_dates(events)

    def run_and_summarize(run_no: int) -> DataFrame:
        daily.run_from_events(lake, events, dates)
        return summarize_by_date(lake.published()).withColumn("run_no", F.lit(run_no))

    summaries = materialize(run_and_summarize(1)).union(run_and_summarize(2))
    return summaries.select(
        "run_date", "run_no", "n_categories", "n_events", "total", "digest"
    )


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage on-time rows, restate dates with late-arriving rows and report the differences.

    A row is late if it landed after its logical date ended. Each category of a restated date has
    its count and total before and after, so consumers can see what changed.
    """
    lake = Lake.temporary(spark)
    events = load(spark, data_dir, "raw_events")
    lake.staging.replace(daily_totals(events.filter(~is_late())))
    return variants.restate_late_dates(lake, events)


LATE_DATA_RESTATEMENT_SQL = f"""
WITH {sql.DEDUPED_EVENTS},
    {sql.build_dedup_cte("FROM raw_events WHERE landed_at < dt + INTERVAL 1 DAY", "on_time")}
SELECT dt::VARCHAR AS run_date, category,
    count(*) FILTER (run = 1) AS cnt_before, sum(amount) FILTER (run = 1) AS total_before,
    count(*) FILTER (run = 2) AS cnt_after, sum(amount) FILTER (run = 2) AS total_after
FROM (SELECT *, 1 AS run FROM on_time UNION ALL SELECT *, 2 FROM kept)
WHERE dt IN (SELECT dt FROM raw_events WHERE landed_at >= dt + INTERVAL 1 DAY)
GROUP BY dt, category
"""


def event_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-06-22"
) -> DataFrame:
    """Load events that landed before ``cutoff``, upsert the rest and return the latest row per ID.

    Unlike the daily totals, this table is deduplicated across dates, so a correction can move an
    event to another date. ``first_landed_at`` records when the ID was first seen.
    """
    lake = Lake.temporary(spark)
    events = load(spark, data_dir, "raw_events")
    is_initial_load = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    upsert.upsert_events(lake, events.filter(is_initial_load))
    upsert.upsert_events(lake, events.filter(~is_initial_load))
    return upsert.current_events_table(lake).read()


EVENT_UPSERT_SQL = """
SELECT event_id, category, amount, dt, landed_at,
    min(landed_at) OVER (PARTITION BY event_id) AS first_landed_at
FROM raw_events WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY landed_at DESC, dt DESC, category NULLS LAST, amount NULLS LAST) = 1
"""


def daily_batch_from_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily batch on the ``events`` table, deriving the date from a timestamp.

    Any table with time, key, group and measure columns can use the same pipeline; only the four
    column names differ. Returns the published rows.
    """
    lake = Lake.temporary(spark)
    events = load(spark, data_dir, "events")
    variants.run_dataset(
        lake, events, date="ts", key="event_id", group="event_type", measure="value"
    )
    return lake.published()


_TIMESTAMPED_EVENTS_SQL = """
SELECT ts::DATE AS dt, event_id, event_type AS category, value AS amount
FROM events WHERE ts IS NOT NULL"""

DAILY_BATCH_FROM_TIMESTAMPS_SQL = f"""
WITH {sql.build_dedup_cte(_TIMESTAMPED_EVENTS_SQL)}, {sql.DEDUPED_TOTALS}, {sql.PASSING_TOTALS}
SELECT * FROM passing
"""


def create_lake_with_curated(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake with the curated layer and markers restored from ``data_dir``."""
    lake = Lake.temporary(spark)
    curated_df, markers = (
        load(spark, data_dir, name) for name in ("curated_agg", "publish_markers")
    )
    restore_curated(lake, curated_df, markers)
    return lake


def _read_published_with_origin(
    lake: Lake, outcomes: list[Outcome], origin: str
) -> DataFrame:
    is_newly_published = F.col("run_date").isin(get_passing_dates(outcomes))
    return lake.published().withColumn(
        "origin", F.when(is_newly_published, origin).otherwise("kept")
    )
