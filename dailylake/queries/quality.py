"""Data quality checks on raw and staged data, supplementing the daily batch's quality gate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dailylake.functions.dates import build_date_spine, distinct_dates
from dailylake.operators import anomalies, quality
from dailylake.operators.conformity import schema_report
from dailylake.operators.rollups import filter_published
from dailylake.plans import rule_checks, variants
from dailylake.queries import sql_parts as sql
from dailylake.schemas import EVENT_SCHEMA, TOTALS_SCHEMA
from dailylake.sources.lake import Lake
from dailylake.sources.tables import load, load_with_inferred_schema


def cleanse_and_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return daily totals after trimming the keys and lowercasing the category.

    'Books ' and 'books' become one category. Rows left without an id or a category go to a
    quarantine table, so that a few invalid rows do not fail the whole date.
    """
    lake = Lake.temporary(spark)
    events = load(spark, data_dir, "raw_events")
    variants.stage_cleansed(lake, events, distinct_dates(events))
    return lake.staging.read()


_PADDING_PATTERN = r"'^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$'"
_CLEANSED_EVENTS = f"""
FROM (
    SELECT dt, amount, regexp_replace(event_id, {_PADDING_PATTERN}, '', 'g') AS event_id,
        lower(regexp_replace(category, {_PADDING_PATTERN}, '', 'g')) AS category
    FROM raw_events)
WHERE event_id <> '' AND category <> ''"""

CLEANSE_AND_AGGREGATE_SQL = f"""
WITH {sql.build_dedup_cte(_CLEANSED_EVENTS)}, {sql.DEDUPED_TOTALS} SELECT * FROM totals
"""


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, nulls and distinct values of each raw column per date.

    The quality gate sees only totals; this shows which raw column caused a failure. Duplicate rows
    are included, and distinct counts are exact.
    """
    return quality.column_profile(
        load(spark, data_dir, "raw_events"), EVENT_SCHEMA.names
    )


RAW_QUALITY_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT dt, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
    n_null / n_rows AS null_rate, count(DISTINCT {name}) AS n_distinct
FROM raw_events GROUP BY dt
""" for name in EVENT_SCHEMA.names)


def quality_rule_report(
    spark: SparkSession, data_dir: str, rules: Sequence[quality.Rule] = ()
) -> DataFrame:
    """Evaluate every rule on every staged date, and store the results by date.

    The quality gate stops at the first violation. This report records the observed value for each
    day and rule, pass or fail, so a metric can be monitored as it approaches its threshold.
    """
    lake = Lake.temporary(spark)
    staged = load(spark, data_dir, "staged_agg")
    rule_checks.check_rules(lake, staged, build_date_spine(staged, "run_date"), rules)
    return rule_checks.rule_results_table(lake).read()


QUALITY_RULE_REPORT_SQL = f"""
WITH {sql.calendar("min(run_date)", "max(run_date)", "staged_agg")}, measured AS (
    SELECT run_date, count(cnt) AS n, count(category) AS categories, count(total) AS totals,
        count(DISTINCT category) + (n > categories)::INT AS distinct_keys
    FROM calendar LEFT JOIN staged_agg USING (run_date) GROUP BY run_date
), results AS (
    SELECT run_date,
        unnest(['row_count', 'category_null_rate', 'total_null_rate', 'repeated_keys'])
            AS rule_name,
        unnest([n, (n - categories) / nullif(n, 0), (n - totals) / nullif(n, 0), n - distinct_keys])
            AS observed,
        unnest([0, 0, 0.2, 0])::DOUBLE AS threshold
    FROM measured
)
SELECT *, CASE WHEN rule_name = 'row_count' THEN observed > threshold
    ELSE coalesce(observed <= threshold, true) END AS passed
FROM results
"""

CONDITIONS = ("amount < 0", "amount > 10000", "event_id IS NULL OR category IS NULL")


def row_condition_checks(
    spark: SparkSession, data_dir: str, conditions: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Count the raw rows that match each SQL predicate in ``conditions``, per date.

    Adding a check requires no new code, and all conditions are evaluated in a single scan.
    """
    return quality.count_condition_matches(
        load(spark, data_dir, "raw_events"), conditions
    )


ROW_CONDITION_CHECKS_SQL = " UNION ALL ".join(f"""
SELECT dt, '{condition}' AS condition_text, count(*) AS n_rows,
    count(*) FILTER ({condition}) AS n_matching, n_matching / n_rows AS match_rate
FROM raw_events GROUP BY dt
""" for condition in CONDITIONS)

_EXPECTED_SCHEMAS = {
    "raw_events": EVENT_SCHEMA,
    "events": EVENT_SCHEMA,
    "staged_agg": TOTALS_SCHEMA,
    "curated_agg": TOTALS_SCHEMA,
}


def schema_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored schemas of four tables with the schemas that the jobs expect.

    Reading with an explicit schema fills a missing column with nulls, so schema drift is best
    caught before a run. Only file metadata is read.
    """
    actual_schemas = {
        name: load_with_inferred_schema(spark, data_dir, name).schema
        for name in _EXPECTED_SCHEMAS
    }
    return schema_report(spark, _EXPECTED_SCHEMAS, actual_schemas)


SCHEMA_CONFORMITY_SQL = """
WITH expected AS (
    SELECT unnest(tables) AS table_name, column_name, expected_type
    FROM (VALUES
        (['raw_events', 'events'], 'event_id', 'string'),
        (['raw_events', 'events', 'staged_agg', 'curated_agg'], 'category', 'string'),
        (['raw_events', 'events'], 'amount', 'double'),
        (['staged_agg', 'curated_agg'], 'cnt', 'bigint'),
        (['staged_agg', 'curated_agg'], 'total', 'double'),
        (['staged_agg', 'curated_agg'], 'run_date', 'string')
    ) AS listed(tables, column_name, expected_type)
), actual AS (
    SELECT table_name, column_name, CASE WHEN data_type = 'VARCHAR' THEN 'string'
        WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(data_type) END AS actual_type
    FROM information_schema.columns WHERE table_name IN (SELECT table_name FROM expected)
), compared AS (
    SELECT *, CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
        WHEN actual_type = expected_type THEN 'ok' ELSE 'wrong type' END AS status
    FROM expected FULL JOIN actual USING (table_name, column_name)
)
SELECT *, bool_and(status IN ('ok', 'extra')) OVER (PARTITION BY table_name) AS table_passes
FROM compared
"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the dates with far fewer or far more events than the week before.

    A partial delivery passes the quality gate as long as it has any rows. A day is 'low' if its
    distinct id count is under half the median of the previous seven days, or 'high' if over double.
    """
    return anomalies.volume_flags(load(spark, data_dir, "raw_events"))


VOLUME_ANOMALIES_SQL = f"""
WITH {sql.calendar("min(dt)", "max(dt)", "raw_events")}, volumes AS (
    SELECT dt, count(DISTINCT event_id) AS n_events
    FROM calendar LEFT JOIN raw_events USING (dt) GROUP BY dt
)
SELECT dt, n_events,
    CASE WHEN count(*) OVER week = 7 THEN (median(n_events) OVER week)::BIGINT END AS baseline,
    CASE WHEN baseline IS NULL THEN 'no baseline' WHEN n_events < baseline / 2 THEN 'low'
        WHEN n_events > 2 * baseline THEN 'high' ELSE 'normal' END AS flag
FROM volumes WINDOW week AS (ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events whose amount is over 20 times their category's published mean.

    Such values are typically sent in the wrong unit, such as cents, and distort a total while its
    count looks normal. Categories with no published history are not checked.
    """
    markers = load(spark, data_dir, "publish_markers")
    history = filter_published(load(spark, data_dir, "curated_agg"), markers)
    return anomalies.find_amount_outliers(load(spark, data_dir, "raw_events"), history)


AMOUNT_OUTLIERS_SQL = f"""
WITH {sql.DEDUPED_EVENTS}, {sql.PUBLISHED_TOTALS}, means AS (
    SELECT category, sum(total) / sum(cnt) AS published_mean FROM marked
    WHERE total IS NOT NULL GROUP BY category HAVING sum(total) > 0 AND sum(cnt) > 0
)
SELECT dt, event_id, category, amount, published_mean
FROM kept JOIN means USING (category) WHERE amount > 20 * published_mean
"""
