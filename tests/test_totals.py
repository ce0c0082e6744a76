"""Tests for deduplication, aggregation and salting."""

import math
import random

import pytest
from pyspark.sql import functions as F

from dailylake.functions.text import strip_whitespace
from dailylake.operators.aggregate import count_and_sum, daily_totals, salt_column
from dailylake.operators.dedup import keep_first_per_key, deduplicate_events
from dailylake.schemas import DOUBLE, INT, STRING, build_schema
from dailylake.session import scoped_settings, create_small_dataframe
from dailylake.sources.synthetic import generate_skewed_events
from tests.comparing import assert_rows
from tests.lakes import MONDAY, TUESDAY, event, make_events_df

KEY_VALUE_SCHEMA = build_schema(key=INT, value=DOUBLE)


@pytest.mark.parametrize("salt", [1, 8])
def test_duplicate_event_is_counted_once(spark, salt):
    sales = [("books", 10.0), ("books", 5.5), ("music", 3.0), ("music", 7.0)]
    rows = [event(MONDAY, f"e{i}", *sale) for i, sale in enumerate(sales, 1)]
    totals_df = daily_totals(make_events_df(spark, *rows, rows[0]), salt)
    assert sorted(totals_df.collect()) == [
        ("books", 2, 15.5, MONDAY),
        ("music", 2, 10.0, MONDAY),
    ]


def test_deduplication_keeps_smallest_row_with_nulls_last(spark):
    payloads = [(None, 0.0), ("b", 1.0), ("a", None), ("a", math.nan), ("a", 9.0)]
    rows = [event(MONDAY, "e", *payload) for payload in payloads]
    rows += [event(TUESDAY, "e", "z", None), event(MONDAY, None, "a", 1.0)]
    deduplicated_df = deduplicate_events(make_events_df(spark, *rows)).select(
        "category", "amount"
    )
    assert_rows(deduplicated_df, [("a", 9.0), ("z", None)])


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    rows = [(None, 1, "b"), (None, 1, "a"), (None, 2, "0")]
    df = create_small_dataframe(
        spark, rows, build_schema(key=INT, rank=INT, note=STRING)
    )
    assert_rows(
        keep_first_per_key(df, ["key"], ["rank"], copies=F.count("*")),
        [(None, 1, "a", 3)],
    )


def test_totals_are_bitwise_identical_for_any_partitioning_and_salt(spark):
    rng = random.Random(0)
    rows = [(0, round(rng.uniform(-50, 5000), 2)) for _ in range(3000)]
    rows += [(1, rng.uniform(0.5, 1) * 10 ** rng.randrange(18)) for _ in range(3000)]
    results = set()
    for n_partitions, salt in [(1, 1), (7, 1), (3, 16)]:
        rng.shuffle(rows)
        df = create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA).repartition(
            n_partitions
        )
        results.add(tuple(sorted(count_and_sum(df, ["key"], "value", salt).collect())))
    (result,) = results
    for key, _, total in result:
        exact_sum = math.fsum(value for row_key, value in rows if row_key == key)
        assert total == pytest.approx(exact_sum, rel=1e-15)


def test_sums_handle_extreme_values(spark):
    cases = [
        ([0.1, 0.2], 0.3),
        ([None, None], None),
        ([1e300, 5.0, -1e300], 5.0),
        ([1e-300, 1e-300], 2e-300),
        ([1.5e308, 1.5e308], math.inf),
        ([-math.inf, 1.0], -math.inf),
        ([math.inf, -math.inf], math.nan),
        ([math.nan, None], math.nan),
    ]
    rows = [(key, value) for key, (values, _) in enumerate(cases) for value in values]
    totals_df = count_and_sum(
        create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA), ["key"], "value"
    ).orderBy("key")
    assert [repr(row.total) for row in totals_df.collect()] == [
        repr(expected) for _, expected in cases
    ]


def test_strip_whitespace_matches_unicode_definition(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    texts = [
        text
        for char in characters
        for text in (char, f"{char}a", f"a{char}", f"a{char}b")
    ]
    df = create_small_dataframe(
        spark, [(text,) for text in texts], build_schema(text=STRING)
    )
    trim_pattern = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
    expected = F.nullif(F.regexp_replace("text", trim_pattern, ""), F.lit(""))
    assert df.filter(~strip_whitespace("text").eqNullSafe(expected)).collect() == []


def test_salt_below_one_is_rejected(spark):
    with pytest.raises(ValueError, match="salt"):
        daily_totals(make_events_df(spark), salt=0)


def test_identical_rows_get_different_salts(spark):
    duplicates_df = spark.range(640, numPartitions=64).select(
        F.lit("same").alias("key")
    )
    salt_counts = (
        duplicates_df.select(salt_column(duplicates_df, 4).alias("salt"))
        .groupBy("salt")
        .count()
        .collect()
    )
    assert len(salt_counts) == 4 and max(count for _, count in salt_counts) < 320


def test_generated_events_match_requested_distribution_at_any_parallelism(spark):
    events = generate_skewed_events(
        spark, rows=20_000, hot_fraction=0.8, num_cold=5
    ).collect()
    assert len({row.event_id for row in events}) == 20_000
    assert sum(row.category == "hot" for row in events) == pytest.approx(
        16_000, rel=0.02
    )
    assert {row.category for row in events} == {"hot", *(f"cold_{i}" for i in range(5))}
    assert all(
        0 <= row.amount <= 100 and round(row.amount, 2) == row.amount for row in events
    )
    with scoped_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert generate_skewed_events(spark, 20_000, 0.8, 5).collect() == events
