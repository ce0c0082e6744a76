"""Tests for substring deduplication against a brute-force reference."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from dailylake.llm import substring_dedup
from dailylake.llm.documents import key_columns
from dailylake.llm.substring_dedup import substring_dedup_report, deduplicate_substrings
from tests.comparing import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def deduplicate_brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), retained_words


def assert_matches_brute_force(docs_df, rows, window, **options):
    report_rows = substring_dedup_report(docs_df, window, **options).collect()
    assert_rows(
        [(*row[:3], split_words(row.text)) for row in report_rows],
        deduplicate_brute_force(rows, window),
    )


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(20, 1 << 20), (7, 2000), (1, 500)]
)
def test_deduplicates_overlapping_passages_and_edge_case_texts(
    spark, window, bucket_bytes
):
    rng = random.Random(window)
    source_words = generate_text(0, 400).split()
    rows = make_edge_case_rows() + [(500, "echo " * 3000), (501, "tick tock " * 40)]
    for doc_id in rng.sample(range(-100, 100), 80):
        starts = rng.choices(range(400), k=4)
        passages = [
            " ".join(source_words[start : start + rng.randint(5, 45)])
            for start in starts
        ]
        rows.append((doc_id, rng.choice([" ", "\n", " \t "]).join(passages)))
    docs_df = make_documents_df(spark, rows).repartition(7)
    assert_matches_brute_force(docs_df, rows, window, bucket_bytes=bucket_bytes)


def test_frequent_passage_does_not_skew_buckets(spark):
    passages = {
        n: generate_text(n + 50_000 if n % 3 else -1, 15) for n in range(10, 9000)
    }
    rows = [
        (n, f"{generate_text(2 * n, 8)} {passage} {generate_text(2 * n + 1, 8)}")
        for n, passage in passages.items()
    ]
    rows += [(n, generate_text(-2, 30)) for n in range(9000, 12_000)]
    docs_df = make_documents_df(spark, rows)
    texts_df = docs_df.select("text", *key_columns())
    bucket_plan = substring_dedup._plan_buckets(
        texts_df, window=20, bucket_bytes=50_000, n_tasks=8
    )
    payloads_df = texts_df.mapInArrow(
        bucket_plan.send, substring_dedup._BUCKET_PAYLOAD_SCHEMA
    )
    bucket_sizes = [
        size
        for _, size in payloads_df.groupBy("bucket")
        .agg(F.sum(F.length("spans")))
        .collect()
    ]
    assert len(bucket_plan.frequent) > 0
    assert max(bucket_sizes) < 3 * sum(bucket_sizes) / len(bucket_sizes)
    assert_matches_brute_force(docs_df, rows, 20, bucket_bytes=50_000)


def test_bucket_read_in_chunks_matches_brute_force(spark):
    rows = [
        (-n, f"{generate_text(n, n % 4)} {generate_text(-1, 25)}") for n in range(1, 61)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, rows).repartition(24), rows, 20, bucket_bytes=100
    )


def test_dictionary_compresses_single_span_payloads_without_changing_results(spark):
    rows = [
        (n, f"{generate_text(n, 60)} {generate_text(-1 - n % 50, 30)}")
        for n in range(1, 600)
    ]
    docs_df = make_documents_df(spark, rows).repartition(4)
    texts_df = docs_df.select("text", *key_columns())
    bucket_plan = substring_dedup._plan_buckets(
        texts_df, window=20, bucket_bytes=1, n_tasks=8
    )
    batches = texts_df.toArrow().to_batches()
    bytes_with_dict, bytes_without_dict = (
        sum(payloads["words"].nbytes for payloads in plan.send(batches))
        for plan in (bucket_plan, replace(bucket_plan, dictionary=b""))
    )
    assert bytes_with_dict < 0.9 * bytes_without_dict
    assert_matches_brute_force(docs_df, rows, 20, bucket_bytes=1)


@pytest.mark.parametrize(
    "excerpts", [[], [b"", b"a", b"b", b"c", b"d", b"e", b"x" * 512, b"y"]]
)
def test_compression_dictionary_is_empty_with_insufficient_text(excerpts):
    assert substring_dedup._train_compression_dictionary(excerpts) == b""


def test_dedup_preserves_whitespace_and_columns_and_orders_null_and_duplicate_ids(
    spark,
):
    passage = generate_text(1, 20)
    other_passage = generate_text(2, 20)
    rows = [
        (None, f"no id {passage}"),
        (5, passage),
        (5, passage),
        (6, f" first\tline\n{passage}  last\nline\n"),
        (7, passage),
        (8, None),
        (9, f"{other_passage} one"),
        (9, f"{other_passage} two"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows).repartition(3))
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    result_rows = deduplicated_df.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMN_NAMES for row in result_rows)
    assert_rows(
        [row[:2] for row in result_rows if row.doc_id != 9],
        [
            (None, "no id "),
            *[(5, passage)] * 2,
            (6, " first\tline\nlast\nline\n"),
            (8, None),
        ],
    )
    assert sorted(len(row.text.split()) for row in result_rows if row.doc_id == 9) == [
        1,
        21,
    ]
