"""Queries that detect hot keys and compute aggregates, joins and statistics on skewed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.operators import rollups, skew
from dailylake.operators.aggregate import daily_totals
from dailylake.operators.joins import lookup_join, salted_join
from dailylake.plans import skew_trials
from dailylake.queries import sql_parts as sql
from dailylake.schemas import DATED_EVENT_SCHEMA
from dailylake.sources.lake import Lake
from dailylake.sources.tables import load

SKEWED_DATE = "2026-06-02"


def aggregate_salted(spark: SparkSession, data_dir: str, salt: int = 16) -> DataFrame:
    """Compute daily totals for all dates in one job, using ``salt`` buckets per category.

    The salt factor does not affect the result, so it can be tuned freely; 1 disables salting.
    """
    return daily_totals(load(spark, data_dir, "raw_events"), salt)


AGGREGATE_SALTED_SQL = (
    f"WITH {sql.DEDUPED_EVENTS}, {sql.DEDUPED_TOTALS} SELECT * FROM totals"
)


def skew_experiment(
    spark: SparkSession, data_dir: str, run_date: str = SKEWED_DATE
) -> DataFrame:
    """Stage a date with salt 1 and then with salt 16, and return the totals from both runs.

    Both runs write the same partition and must produce the same rows. Their durations are logged,
    and their jobs are labelled so that their tasks can be distinguished in the event log.
    """
    events = load(spark, data_dir, "raw_events")
    runs = skew_trials.compare_salts(
        Lake.temporary(spark), events, run_date, salts=(1, 16)
    )
    unsalted, salted = (
        run.totals.select(F.lit(run.salt).alias("salt"), "*") for run in runs
    )
    return unsalted.union(salted)


SKEW_EXPERIMENT_SQL = f"""
SELECT unnest([1, 16]) AS salt, * FROM ({AGGREGATE_SALTED_SQL}) WHERE run_date = '{SKEWED_DATE}'
"""


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew of category and event_id for each date.

    Reports the most frequent key, its share of rows and its row count relative to the median.
    These two columns are the shuffle keys, so they are the likely cause of straggler tasks.
    """
    return skew.key_profile(
        load(spark, data_dir, "raw_events"), ["category", "event_id"]
    )


KEY_SKEW_PROFILE_SQL = """
WITH sizes AS (
    SELECT dt, 'category' AS key_column, category AS key, count(*) AS n FROM raw_events GROUP BY ALL
    UNION ALL
    SELECT dt, 'event_id', event_id, count(*) FROM raw_events GROUP BY ALL
)
SELECT dt, key_column, sum(n)::BIGINT AS n_rows, count(*) AS n_keys,
    first(key ORDER BY n DESC, key NULLS LAST) AS top_key, max(n) AS max_rows,
    median(n) AS median_rows, max_rows / n_rows AS top_share, max_rows / median_rows AS skew_ratio
FROM sizes GROUP BY dt, key_column
"""


def department_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per department, including events with no dimension match.

    Events with an unknown category or department are grouped under a null dept_id, so each date's
    department totals reconcile with its events.
    """
    tables = (
        load(spark, data_dir, name)
        for name in ("raw_events", "categories", "departments")
    )
    return rollups.totals_by_department(*tables)


DEPARTMENT_TOTALS_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT dt::VARCHAR AS run_date, departments.dept_id, dept_name, count(*) AS cnt,
    sum(amount) AS total
FROM kept LEFT JOIN categories USING (category)
    LEFT JOIN departments ON departments.dept_id = categories.dept_id
GROUP BY ALL
"""


def skewed_join_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw row with its category attributes using a skew-tolerant join.

    The categories table grows with the data, so it is broadcast only if its measured size is small;
    otherwise the hot keys are salted. ``matched`` is false for an unknown category.
    """
    events = load(spark, data_dir, "raw_events").select(*DATED_EVENT_SCHEMA.names)
    categories = load(spark, data_dir, "categories").withColumn("matched", F.lit(True))
    joined = lookup_join(events, categories, ["category"], "left").fillna(
        {"matched": False}
    )
    return joined.select(*events.columns, "dept_id", "display_name", "matched")


SKEWED_JOIN_ENRICH_SQL = """
SELECT dt, event_id, raw_events.category, amount, dept_id, display_name,
    categories.category IS NOT NULL AS matched
FROM raw_events LEFT JOIN categories ON categories.category = raw_events.category
"""


def salted_join_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add dept_id to every raw row using a shuffle join that salts the hot categories.

    :func:`skewed_join_enrich` falls back to this when the dimension is too large to broadcast.
    """
    events = load(spark, data_dir, "raw_events").select(*DATED_EVENT_SCHEMA.names)
    categories = load(spark, data_dir, "categories").select("category", "dept_id")
    return salted_join(events, categories, ["category"], "left").select(
        *events.columns, "dept_id"
    )


SALTED_JOIN_ENRICH_SQL = """
SELECT dt, event_id, category, amount, dept_id FROM raw_events LEFT JOIN categories USING (category)
"""


def salted_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and total amounts per dept_id to validate :func:`salted_join_enrich`.

    No salting is needed: rows are pre-aggregated by category, so no raw rows are shuffled.
    """
    tables = (load(spark, data_dir, name) for name in ("raw_events", "categories"))
    return rollups.raw_totals_by_department(*tables)


SALTED_JOIN_TOTALS_SQL = """
SELECT dept_id, count(*) AS cnt, sum(amount) AS total
FROM raw_events LEFT JOIN categories USING (category) GROUP BY dept_id
"""


def join_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-category cardinality of a join between events and curated history.

    The join is many-to-many, so its output could be far larger than either input. Counting first
    costs one aggregation and shows which keys would need salting.
    """
    events, history = (
        load(spark, data_dir, name) for name in ("raw_events", "curated_agg")
    )
    return skew.compute_join_cardinality(events, history, "category")


JOIN_SIZE_FORECAST_SQL = """
WITH sizes AS (
    SELECT category, coalesce(events.n, 0) AS left_rows, coalesce(history.n, 0) AS right_rows,
        left_rows * right_rows AS joined_rows
    FROM (SELECT category, count(*) AS n FROM raw_events GROUP BY ALL) events
    FULL JOIN (SELECT category, count(*) AS n FROM curated_agg GROUP BY ALL) history
        USING (category)
    WHERE category IS NOT NULL
)
SELECT *, joined_rows / nullif(sum(joined_rows) OVER (), 0) AS joined_share FROM sizes
"""


def skewed_exact_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct id count, median amount and p99 amount for each category.

    Unlike counts and sums, these cannot be pre-aggregated before the shuffle, so a hot category
    would overload one task; its amounts are ranked in slices instead. Events are deduplicated first.
    """
    return rollups.category_statistics(load(spark, data_dir, "raw_events"))


SKEWED_EXACT_STATISTICS_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT category, count(*) AS cnt, count(DISTINCT event_id) AS n_ids,
    quantile_cont(amount, 0.5) AS median_amount, quantile_cont(amount, 0.99) AS p99_amount
FROM kept GROUP BY category
"""


def salt_factor_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the salt factor required for each date's hot categories.

    A category is hot if it exceeds one task's share of the date's rows, assuming 200 tasks. Its salt
    is the smallest power of two, up to 1,024, that keeps every salt bucket within that share.
    """
    return skew.choose_salts(load(spark, data_dir, "raw_events"))


def sampled_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the category distribution from a 10% sample.

    This is enough to detect hot keys at a tenth of the aggregation cost. Rare categories may be
    missing. The sample is deterministic for the same input files.
    """
    return skew.estimate_key_counts(
        load(spark, data_dir, "raw_events"), "category", one_in=10
    )


def skew_mitigation_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark runtime and task balance of a category aggregation and join per skew mitigation.

    Every mitigation adds overhead, so the cheapest one that measurably helps is recommended, or
    'none' if none does. Inapplicable mitigations report why they were skipped. Timings are medians
    of three runs and vary between calls.
    """
    events = load(spark, data_dir, "raw_events").select(*DATED_EVENT_SCHEMA.names)
    categories = load(spark, data_dir, "categories")
    return skew_trials.benchmark_skew_mitigations(
        events, categories, "category", "amount"
    )
