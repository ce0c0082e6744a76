"""Tests that skew handling for groups too large for one task does not change operator results."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import count, islice

import pytest
from pyspark.sql import functions as F

from dailylake.operators import joins, redelivery
from dailylake.operators.components import component_labels
from dailylake.operators.intervals import find_overlapping_pairs
from dailylake.operators.quantiles import exact_quantiles
from dailylake.operators.skew import choose_salts
from dailylake.plans.skew_trials import benchmark_skew_mitigations
from dailylake.queries import attempts as attempt_queries
from dailylake.queries import event_logs as log_queries
from dailylake.queries import skew
from dailylake.queries.duplicates import REDELIVERED_FILE_GROUPS_SQL
from dailylake.reports import attempts, stages
from dailylake.schemas import STRING, build_schema
from dailylake.session import scoped_settings, create_small_dataframe
from dailylake.sources.tables import load
from tests.comparing import assert_matches_sql, assert_rows, fetch_rows
from tests.lakes import (
    MONDAY,
    event,
    make_events_df,
    get_physical_plan,
    collect_task_metrics,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    ("report", "table", "statement"),
    [
        (attempts.retry_statistics, "job_attempts", attempt_queries.RETRY_REPORT_SQL),
        (
            attempts.ungated_publishes,
            "job_attempts",
            attempt_queries.GATE_ORDER_AUDIT_SQL,
        ),
        (
            attempts.double_starts,
            "job_attempts",
            attempt_queries.OVERLAPPING_ATTEMPTS_SQL,
        ),
        (stages.stage_skew, "event_log_lines", log_queries.TASK_SKEW_PROFILE_SQL),
        (stages.stragglers, "event_log_lines", log_queries.STRAGGLER_TASKS_SQL),
    ],
    ids=["retries", "gate order", "overlaps", "stage skew", "stragglers"],
)
def test_reports_match_sql_when_groups_are_split(
    spark, rough_dir, report, table, statement
):
    with scoped_settings(spark, NO_BROADCAST):
        result = report(load(spark, rough_dir, table), max_group_rows=2)
        assert_matches_sql(result, statement, rough_dir)


def test_rank_based_quantiles_match_builtin_percentile(spark, rough_dir):
    events = load(spark, rough_dir, "raw_events")
    quantiles = {"least": 0.0, "third": 1 / 3, "median": 0.5, "greatest": 1.0}
    result = exact_quantiles(
        events, ["category"], {"amount": quantiles}, max_group_rows=1
    )
    percentile_exprs = [
        F.percentile("amount", quantile) for quantile in quantiles.values()
    ]
    assert "percentile" not in get_physical_plan(result)
    assert_rows(result, events.groupBy("category").agg(*percentile_exprs).collect())


@pytest.mark.parametrize("hot", ["1", None])
def test_salted_join_distributes_duplicate_hot_key_rows_without_loss(spark, hot):
    key = F.when(F.col("id") % 3 > 0, F.lit(hot)).otherwise(
        (F.col("id") % 1000).cast("string")
    )
    facts = spark.range(60_000, numPartitions=60).select(key.alias("key"))
    lookup = spark.range(1000).select(
        (F.col("id") % 500).cast("string").alias("key"), "id"
    )
    with scoped_settings(spark, NO_PARTITION_COALESCING):
        joined_df = joins.salted_join(facts, lookup, ["key"], "left")
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        facts.join(lookup, "key", "left").collect()
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_lookup_join_broadcasts_only_within_size_limit(spark):
    facts = spark.range(100)
    lookup = spark.range(10).withColumn("text", F.lit("x" * 1000))

    def get_join_plan(limit: int) -> str:
        return get_physical_plan(
            joins.lookup_join(facts, lookup, ["id"], broadcast_limit=limit)
        )

    assert "SortMergeJoin" not in get_join_plan(20_000)
    assert "SortMergeJoin" in get_join_plan(10_000)
    with scoped_settings(spark, NO_BROADCAST):
        assert "SortMergeJoin" in get_join_plan(20_000)


def test_file_groups_match_sql_with_join_based_edge_contraction(spark, rough_dir):
    groups = redelivery.group_files_by_shared_ids(
        load(spark, rough_dir, "raw_events"), max_task_edges=20
    )
    assert_matches_sql(groups, REDELIVERED_FILE_GROUPS_SQL, rough_dir)


def test_open_ended_interval_overlaps_all_later_intervals(spark):
    end = F.when(F.col("id") > 0, F.col("id") + 1)
    intervals = spark.range(25_000).withColumns(
        {"key": F.lit("k"), "start": F.col("id"), "end": end}
    )
    pairs = find_overlapping_pairs(
        intervals, ["key"], "id", "start", "end", max_group_rows=1000
    )
    assert_rows(
        pairs.select("earlier.id", "later.id"), [(0, n) for n in range(1, 25_000)]
    )


@pytest.mark.parametrize(
    "max_task_edges", [100, 1000], ids=["contracted", "in one task"]
)
def test_connected_components_of_chain_star_and_ring_graphs(spark, max_task_edges):
    rng = random.Random(5)
    node_ids = [f"n{i:04d}" for i in rng.sample(range(900), 900)]
    chain = node_ids[:400]
    star = node_ids[400:800]
    ring = sorted(node_ids[800:])
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += zip(ring, ring[1:] + ring[:1])
    edges += [("pair", "pair's other"), ("alone", "alone")]
    edges_df = create_small_dataframe(
        spark, edges * 2, build_schema(one=STRING, other=STRING)
    )
    components = defaultdict(list)
    for node, label in component_labels(edges_df, max_task_edges).collect():
        components[label].append(node)
    expected = chain, star, ring, ["pair", "pair's other"]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))
    assert all(label in nodes for label, nodes in components.items())


@pytest.mark.parametrize(("holders", "group_size"), [(20, 20), (21, 1), (3000, 1)])
def test_file_grouping_ignores_ids_shared_by_too_many_files(spark, holders, group_size):
    events = spark.range(holders * 2).select(
        F.lit("shared").alias("event_id"),
        F.lit("2026-06-01").cast("date").alias("dt"),
        (F.col("id") % holders).cast("string").alias("file_name"),
    )
    assert_rows(
        redelivery.group_files_by_shared_ids(events).select("n_files"),
        [(group_size,)] * holders,
    )


def test_salt_factors_match_reference_implementation(spark, data_dir):
    checksums_by_group = defaultdict(list)
    daily_counts = Counter()
    distinct_events_sql = "SELECT DISTINCT dt, category, event_id FROM raw_events WHERE event_id IS NOT NULL"
    for day, category, event_id in fetch_rows(data_dir, distinct_events_sql):
        checksums_by_group[day, category].append(zlib.crc32(event_id.encode()))
        daily_counts[day] += 1
    expected = []
    for (day, category), checksums in checksums_by_group.items():
        limit, salt_factor, max_bucket_size = (
            max(10, -(-daily_counts[day] // 200)),
            1,
            len(checksums),
        )
        while max_bucket_size > limit and salt_factor < 1024:
            salt_factor *= 2
            max_bucket_size = max(
                Counter(checksum % salt_factor for checksum in checksums).values()
            )
        if salt_factor > 1:
            expected.append(
                (day, category, len(checksums), limit, salt_factor, max_bucket_size)
            )
    assert expected
    assert_rows(skew.salt_factor_search(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("shared_bits", "salt", "largest"), [(6, 128, 6), (10, 1024, 12)]
)
def test_bucket_collisions_increase_salt_factor(spark, shared_bits, salt, largest):
    def find_colliding_ids(remainder: int) -> list[str]:
        ids = (f"e{i}" for i in count())
        colliding_ids = (
            key
            for key in ids
            if zlib.crc32(key.encode()) % (2 << shared_bits) == remainder
        )
        return list(islice(colliding_ids, 6))

    rows = [
        event(MONDAY, event_id, None, 1.0)
        for event_id in find_colliding_ids(0) + find_colliding_ids(1 << shared_bits)
    ]
    salt_factors = choose_salts(make_events_df(spark, *rows, *rows)).drop("dt")
    assert_rows(salt_factors, [(None, 12, 10, salt, largest)])


def test_benchmark_recommends_one_mitigation_per_workload(spark, sample_dir):
    original_conf = dict(spark.conf.getAll)
    trials = skew.skew_mitigation_benchmark(spark, sample_dir).collect()
    assert sorted(row.workload for row in trials if row.recommended) == [
        "aggregate",
        "join",
    ]
    assert [row[:2] for row in trials if row.skipped] == [("join", "more partitions")]
    assert all(
        row.seconds > 0 and row.skew_ratio >= 1 for row in trials if not row.skipped
    )
    max_task_rows = {(row.workload, row.remedy): row.max_task_rows for row in trials}
    assert max_task_rows["join", "salting"] < max_task_rows["join", "none"]
    assert max_task_rows["aggregate", "none"] < max_task_rows["join", "none"] / 10
    assert dict(spark.conf.getAll) == original_conf


def test_benchmark_reports_timed_job_metrics_and_skip_reasons(spark):
    events = spark.range(4000, numPartitions=4).selectExpr(
        "id div 4000 AS key", "1D AS amount"
    )
    with scoped_settings(spark, NO_BROADCAST):
        trials = benchmark_skew_mitigations(
            events, spark.range(1).toDF("key"), "key", "amount", repeats=1
        )
    results = {(row.workload, row.remedy): row for row in trials.collect()}
    assert results["aggregate", "none"].max_task_rows == 4
    assert results["join", "none"].max_task_rows == 4001
    assert "100.0% of the rows" in results["join", "more partitions"].skipped
    assert "broadcast limit" in results["join", "broadcast"].skipped
    assert results["join", "broadcast"].seconds is None


def test_benchmark_joins_all_hot_key_rows_without_buffering(spark):
    n_rows = 1_000_000
    dimension = spark.range(1).toDF("key")
    events = spark.range(n_rows).selectExpr(
        f"id div {n_rows} AS key", "double(id) AS amount"
    )
    task_metrics = collect_task_metrics(
        spark,
        lambda: benchmark_skew_mitigations(
            events, dimension, "key", "amount", repeats=1
        ),
    )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics)
        == n_rows + 1
    )
    assert max(task["Peak Execution Memory"] for task in task_metrics) < 8 * n_rows


def test_shuffle_hash_is_chosen_only_when_largest_partition_is_within_limit(spark):
    uniform_df = spark.range(1000).withColumn("text", F.lit("x" * 100))
    skewed_df = uniform_df.withColumn("id", F.lit(0).cast("long"))
    assert (
        joins.choose_shuffle_join_hint(uniform_df, ["id"], limit=50_000)
        == "shuffle_hash"
    )
    assert joins.choose_shuffle_join_hint(skewed_df, ["id"], limit=50_000) == "merge"


def test_salted_shuffle_hash_join_matches_unsalted_join(spark):
    facts = spark.range(6000).selectExpr("nullif(if(id % 2 = 0, 1, id % 50), 3) AS key")
    lookup = spark.range(40).selectExpr("id % 20 AS key", "id")
    joined_df = joins.salted_join(facts, lookup, ["key"], "left", method="shuffle_hash")
    assert "ShuffledHashJoin" in get_physical_plan(joined_df)
    assert_rows(joined_df, facts.join(lookup, "key", "left").collect())
