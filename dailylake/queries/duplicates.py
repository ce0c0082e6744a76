"""Event deduplication and duplicate reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.functions.dates import distinct_dates
from dailylake.operators import dedup, redelivery
from dailylake.plans import variants
from dailylake.queries import sql_parts as sql
from dailylake.sources.lake import Lake
from dailylake.sources.tables import load


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by date and ID, with counts of copies and distinct versions.

    These rows feed the daily totals. Identical copies are harmless replays; multiple versions are
    a conflict, resolved by keeping the lowest category and then the lowest amount.
    """
    return dedup.deduplicate_events_with_counts(load(spark, data_dir, "raw_events"))


DEDUP_BY_KEY_SQL = f"""
WITH {sql.DEDUPED_EVENTS}, counts AS (
    SELECT dt, event_id, count(*) AS n_copies, count(DISTINCT (category, amount)) AS n_versions
    FROM raw_events GROUP BY dt, event_id
)
SELECT * FROM kept JOIN counts USING (dt, event_id)
"""


def dedup_whole_rows_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged daily totals for a feed with unreliable IDs, dropping only exact duplicates.

    Rows with a null ID are included, as are rows that share an ID but differ in other columns.
    """
    lake = Lake.temporary(spark)
    events = load(spark, data_dir, "raw_events")
    variants.stage_without_key(lake, events, distinct_dates(events))
    return lake.staging.read()


DEDUP_WHOLE_ROWS_TOTALS_SQL = f"""
WITH kept AS (SELECT DISTINCT dt, event_id, category, amount FROM raw_events), {sql.DEDUPED_TOTALS}
SELECT * FROM totals
"""

_LINE_ITEM_ORDER = [
    "l_shipdate",
    "l_partkey",
    "l_suppkey",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
    "l_returnflag",
    "l_linestatus",
]


def dedup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest shipped line item per order and line number, with its copy count.

    This applies the event deduplication logic to a wide table with a composite key. The remaining
    columns break ties, so the retained row is deterministic and always a complete input row.
    """
    line_items = load(spark, data_dir, "lineitem")
    key_columns = ["l_orderkey", "l_linenumber"]
    return dedup.keep_first_per_key(
        line_items, key_columns, _LINE_ITEM_ORDER, n_copies=F.count("*")
    )


DEDUP_COMPOSITE_KEY_SQL = f"""
SELECT l_orderkey, l_linenumber, {", ".join(_LINE_ITEM_ORDER[1:])}, l_shipdate,
    count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS n_copies
FROM lineitem
QUALIFY row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY {", ".join(f"{name} NULLS LAST" for name in _LINE_ITEM_ORDER)}) = 1
"""


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique events, dropped duplicates and rows with a null ID per date.

    The three sum to the date's raw row count, which explains why the totals include fewer events
    than were delivered. Duplicated IDs and conflicting IDs are also counted.
    """
    return dedup.duplicate_accounting(load(spark, data_dir, "raw_events"))


DUPLICATE_REPORT_SQL = """
WITH ids AS (
    SELECT dt, count(*) AS copies, count(DISTINCT (category, amount)) AS versions
    FROM raw_events WHERE event_id IS NOT NULL GROUP BY dt, event_id
)
SELECT dt, count(*) AS n_rows, count(*) - count(event_id) AS n_null_id,
    count(DISTINCT event_id) AS n_events, n_rows - n_null_id - n_events AS n_dropped,
    (SELECT count(*) FROM ids WHERE ids.dt = raw_events.dt AND copies > 1) AS n_repeated_ids,
    (SELECT count(*) FROM ids WHERE ids.dt = raw_events.dt AND versions > 1) AS n_conflicting_ids
FROM raw_events GROUP BY dt
"""


def cross_date_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event IDs that appear under more than one logical date.

    Each date is deduplicated independently, so the totals count these events more than once.
    ``conflicting`` distinguishes a correction from an identical replay.
    """
    return dedup.ids_on_several_dates(load(spark, data_dir, "raw_events"))


CROSS_DATE_DUPLICATES_SQL = """
SELECT event_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS n_dates,
    count(*) AS n_rows, count(DISTINCT (category, amount)) > 1 AS conflicting
FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING n_dates > 1
"""


def redelivered_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw files into connected components linked by shared event IDs.

    Correcting one file may require rerunning every date in its group. Each group is identified by
    its first file. IDs in more than 20 files are treated as placeholders and do not link files.
    """
    return redelivery.group_files_by_shared_ids(load(spark, data_dir, "raw_events"))


REDELIVERED_FILE_GROUPS_SQL = """
WITH RECURSIVE files AS (
    SELECT *, row_number() OVER (ORDER BY dt, file_name) AS file
    FROM (SELECT DISTINCT dt, file_name FROM raw_events)
), holders AS (
    SELECT * FROM (
        SELECT DISTINCT event_id, file FROM raw_events JOIN files USING (dt, file_name))
    QUALIFY count(*) OVER (PARTITION BY event_id) <= 20
), links AS (
    SELECT DISTINCT one.file, other.file AS other
    FROM holders one JOIN holders other USING (event_id)
), reach(file, other) AS (
    SELECT file, file FROM files
    UNION
    SELECT reach.file, links.other FROM reach JOIN links ON links.file = reach.other
)
SELECT own.dt, own.file_name, arg_min(member.dt, member.file) AS group_dt,
    arg_min(member.file_name, member.file) AS group_file, count(*) AS n_files,
    count(DISTINCT member.dt) AS n_dates
FROM reach JOIN files own ON own.file = reach.file JOIN files member ON member.file = reach.other
GROUP BY own.dt, own.file_name
"""
