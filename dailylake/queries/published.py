"""Reading, validating, compacting and safely republishing the curated table."""

from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.functions.dates import distinct_dates
from dailylake.operators import compare, rollups
from dailylake.plans import compaction, daily
from dailylake.plans.reconciliation import reconcile
from dailylake.plans.restore import restore_curated, restore_curated_files
from dailylake.queries import sql_parts as sql
from dailylake.queries.batch import create_lake_with_curated
from dailylake.session import create_small_dataframe
from dailylake.sources.lake import Lake
from dailylake.sources.tables import load


def published_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated rows visible to consumers: those in partitions with a success marker.

    Overwriting a partition is not atomic, so the presence of files does not mean that a date is
    complete. Files in partitions without a marker are never opened.
    """
    return create_lake_with_curated(spark, data_dir).published()


PUBLISHED_READ_SQL = f"WITH {sql.PUBLISHED_TOTALS} SELECT * FROM marked"


def published_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published totals by week and category, and flag whether each week is complete.

    Weeks start on Monday. Without the flag, a week with an unpublished day would look like a week
    of poor sales.
    """
    markers = load(spark, data_dir, "publish_markers")
    return rollups.weekly_totals(load(spark, data_dir, "curated_agg"), markers)


PUBLISHED_WEEKLY_TOTALS_SQL = """
WITH weeks AS (
    SELECT run_date, date_trunc('week', run_date::DATE)::DATE AS week_start,
        count(*) OVER (PARTITION BY week_start) = 7 AS week_complete
    FROM publish_markers
)
SELECT week_start, category, sum(cnt)::BIGINT AS cnt, sum(total) AS total,
    count(DISTINCT run_date) AS n_days, week_complete
FROM curated_agg JOIN weeks USING (run_date) GROUP BY week_start, category, week_complete
"""


def partition_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a row count and an order-independent fingerprint for each staged and curated date.

    Partitions that match on both contain the same rows to the cent, so only mismatches need
    inspecting with :func:`run_diff`.
    """
    staged = load(spark, data_dir, "staged_agg").withColumn("layer", F.lit("staging"))
    curated = load(spark, data_dir, "curated_agg").withColumn("layer", F.lit("curated"))
    return compare.fingerprints(staged.union(curated), "layer")


PARTITION_FINGERPRINT_SQL = f"""
SELECT layer, run_date, count(*) AS n_rows, {sql.ROW_FINGERPRINT} AS fingerprint
FROM (SELECT *, 'staging' AS layer FROM staged_agg UNION ALL SELECT *, 'curated' FROM curated_agg)
GROUP BY layer, run_date
"""


def run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the staged totals against the curated totals, ignoring floating-point noise.

    Returns one row per added, removed or changed category, with old and new values, for reviewing
    a rerun before it is published. Dates present on only one side are excluded.
    """
    old, new = (load(spark, data_dir, name) for name in ("curated_agg", "staged_agg"))
    return compare.diff_totals(old, new)


RUN_DIFF_SQL = """
WITH old AS (
    SELECT run_date, category, count(*) AS n, sum(cnt)::BIGINT AS cnt, sum(total) AS total
    FROM curated_agg WHERE run_date IN (SELECT run_date FROM staged_agg) GROUP BY ALL
), new AS (
    SELECT run_date, category, count(*) AS n, sum(cnt)::BIGINT AS cnt, sum(total) AS total
    FROM staged_agg WHERE run_date IN (SELECT run_date FROM curated_agg) GROUP BY ALL
)
SELECT coalesce(old.run_date, new.run_date) AS run_date,
    coalesce(old.category, new.category) AS category,
    CASE WHEN old.n IS NULL THEN 'added' WHEN new.n IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    coalesce(old.n, 0) AS old_rows, old.cnt AS old_cnt, old.total AS old_total,
    coalesce(new.n, 0) AS new_rows, new.cnt AS new_cnt, new.total AS new_total
FROM old FULL JOIN new
    ON old.run_date = new.run_date AND old.category IS NOT DISTINCT FROM new.category
WHERE old.n IS DISTINCT FROM new.n OR old.cnt <> new.cnt
    OR (old.total IS NULL) <> (new.total IS NULL)
    OR (old.total <> new.total AND (NOT isfinite(old.total - new.total)
        OR abs(old.total - new.total) > 1e-9 * greatest(1, abs(old.total), abs(new.total))))
"""


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published date of the shop dataset with totals recomputed from raw events.

    A marker only shows that a run finished. Late or withdrawn raw files, and lost or duplicated
    curated files, appear here as missing, extra or changed categories.
    """
    lake = Lake.temporary(spark)
    restore_curated(
        lake, *(load(spark, data_dir, name) for name in ("shop_agg", "shop_markers"))
    )
    return reconcile(lake, load(spark, data_dir, "shop_events")).dates


PUBLISH_RECONCILIATION_SQL = f"""
WITH {sql.build_dedup_cte("FROM shop_events")}, {sql.DEDUPED_TOTALS}, published AS (
    SELECT run_date, category, sum(cnt) AS cnt, sum(total) AS total FROM shop_agg GROUP BY ALL
), compared AS (
    SELECT coalesce(r.run_date, p.run_date) AS run_date, r.cnt AS r_cnt, p.cnt AS p_cnt,
        r.total AS r_total, p.total AS p_total,
        CASE WHEN p.cnt IS NULL THEN 'missing' WHEN r.cnt IS NULL THEN 'extra'
            WHEN r.cnt <> p.cnt OR (r.total IS NULL) <> (p.total IS NULL)
                OR (r.total <> p.total AND (NOT isfinite(r.total - p.total)
                    OR abs(r.total - p.total) > 1e-9 * greatest(1, abs(r.total), abs(p.total))))
            THEN 'changed' END AS finding
    FROM totals r FULL JOIN published p
        ON r.run_date = p.run_date AND r.category IS NOT DISTINCT FROM p.category
)
SELECT run_date,
    CASE WHEN run_date NOT IN (SELECT dt::VARCHAR FROM shop_events) THEN 'no raw'
        WHEN count(finding) > 0 THEN 'mismatch' ELSE 'match' END AS status,
    coalesce(sum(r_cnt), 0)::BIGINT AS raw_cnt, coalesce(sum(p_cnt), 0)::BIGINT AS published_cnt,
    sum(r_total) AS raw_total, sum(p_total) AS published_total,
    count(*) FILTER (finding = 'missing') AS n_missing,
    count(*) FILTER (finding = 'extra') AS n_extra,
    count(*) FILTER (finding = 'changed') AS n_changed
FROM shop_markers LEFT JOIN compared USING (run_date) GROUP BY run_date
"""


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge or split the shop's curated files to target 128 to 256 MiB, then return all rows.

    Every small file costs each reader a request and a task. Rows and markers are unchanged; each
    output row includes the action taken on its partition and the file counts before and after.
    """
    lake = Lake.temporary(spark)
    curated, markers = (
        load(spark, data_dir, name) for name in ("shop_agg", "shop_markers")
    )
    restore_curated_files(lake, curated, markers)
    # Small enough to broadcast: at most one row per calendar day.
    results = F.broadcast(
        create_small_dataframe(
            spark, compaction.compact(lake), compaction.COMPACTION_RESULT_SCHEMA
        )
    )
    compacted = lake.curated.read()
    return compacted.join(results, "run_date").select(
        *compacted.columns, *results.columns[1:]
    )


# Only valid for partitions under 128 MiB, as the SQL has no access to file sizes.
COMPACT_PARTITIONS_SQL = """
WITH dates AS (SELECT run_date, count(DISTINCT file_name) AS n FROM shop_agg GROUP BY run_date)
SELECT category, cnt, total, run_date, if(n > 1, 'merge', 'keep') AS action, n AS files_before,
    1::BIGINT AS files_after, run_date IN (SELECT run_date FROM shop_markers) AS marked
FROM shop_agg JOIN dates USING (run_date)
"""


def concurrent_publish_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check consistency when a publish of the staged rows races a restore of the curated rows.

    A consumer reads a snapshot as soon as the first run finishes. For each date that ends up
    published, the result gives each run's row count, and whether the snapshot and the final state
    each match a single run rather than a mix of both. Which run wins is nondeterministic.
    """
    lake = create_lake_with_curated(spark, data_dir)
    dates = distinct_dates(load(spark, data_dir, "staged_agg"), "run_date")

    def publish(table: str) -> None:
        writer_lake = Lake(spark.newSession(), lake.root)
        totals = load(writer_lake.spark, data_dir, table).filter(
            F.col("run_date").isin(dates)
        )
        daily.run_from_totals(writer_lake, totals, dates)

    with ThreadPoolExecutor(2) as pool:
        wrap = inheritable_thread_target(spark)
        futures = [
            pool.submit(wrap(publish), table) for table in ("staged_agg", "curated_agg")
        ]
        wait(futures, return_when=FIRST_COMPLETED)
        snapshot = lake.published(copy=True)
        for future in futures:
            future.result()

    versions = {
        "staged": load(spark, data_dir, "staged_agg"),
        "restored": load(spark, data_dir, "curated_agg"),
        "meanwhile": snapshot,
        "final": lake.published(),
    }
    comparison = compare.compare_versions(versions).filter(F.col("final").isNotNull())

    def is_consistent(name: str) -> Column:
        return F.coalesce(
            F.col(name).isin(F.col("staged"), F.col("restored")), F.isnull(name)
        )

    return comparison.select(
        "run_date",
        F.zeroifnull("staged.n_categories").alias("staged_rows"),
        F.zeroifnull("restored.n_categories").alias("restored_rows"),
        is_consistent("meanwhile").alias("whole_meanwhile"),
        is_consistent("final").alias("whole_at_end"),
    )


CONCURRENT_PUBLISH_SAFETY_SQL = """
WITH staged AS (
    SELECT run_date, count(*) AS n, count(category) = n AS passes FROM staged_agg GROUP BY run_date
), restored AS (
    SELECT run_date, count(*) AS n, count(category) = n AS passes FROM curated_agg GROUP BY run_date
)
SELECT run_date, coalesce(staged.n, 0) AS staged_rows, coalesce(restored.n, 0) AS restored_rows,
    true AS whole_meanwhile, true AS whole_at_end
FROM staged FULL JOIN restored USING (run_date)
WHERE staged.passes OR (restored.passes AND staged.n > 0)
    OR (restored.n > 0 AND run_date IN (SELECT run_date FROM publish_markers))
"""
