"""Tests for token attribution against character offsets from an independent tokenizer library."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer

from dailylake.llm import token_counts
from dailylake.llm.tables import vocabulary_path
from dailylake.schemas import build_schema
from dailylake.session import create_small_dataframe
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.TiktokenVocabulary(vocabulary_path("byte_bpe_50k.tiktoken"))


def count_tokens_brute_force(token_spans, sections, rule):
    section_counts, n_crossing = Counter(), 0
    for start, end in token_spans:
        overlaps = [
            range(max(start, section["start"]), min(end, section["end"]))
            for section in sections
        ]
        candidates = [
            (
                {"majority": -len(overlap), "first": overlap[0], "last": -overlap[-1]}[
                    rule
                ],
                i,
            )
            for i, overlap in enumerate(overlaps)
            if overlap
        ]
        n_crossing += len(candidates) > 1
        section_counts[min(candidates)[1] if candidates else None] += 1
    return (
        len(token_spans),
        n_crossing,
        section_counts[None],
        [section_counts[i] for i in range(len(sections))],
    )


@pytest.mark.parametrize("rule", token_counts.BOUNDARY_RULES)
def test_random_sections_with_gaps_and_overlaps(spark, vocabulary, rule):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    rng, rows, expected = random.Random(0), [], []
    documents = [
        *make_edge_case_rows(),
        *((n % 5, f"{generate_text(n, 8)} é😀 <|endoftext|>") for n in range(30)),
    ]
    for doc_id, text in documents:
        bounds = [
            sorted(rng.choices(range(-3, len(text or "") + 5), k=2)) for _ in range(4)
        ]
        sections = [
            {"name": "part", "start": start, "end": end} for start, end in bounds
        ]
        rows.append((doc_id, text, sections))
        expected.append(
            (
                doc_id,
                *count_tokens_brute_force(
                    tokenizer.encode(text or "").offsets, sections, rule
                ),
            )
        )
    docs_df = create_small_dataframe(
        spark,
        rows,
        build_schema(DOCUMENT_SCHEMA, parts=ArrayType(token_counts.SECTION_SCHEMA)),
    )
    counts_df = token_counts.count_tokens(
        with_conflicting_columns(docs_df), vocabulary, F.col("parts"), rule
    )
    assert_rows(counts_df.withColumn("sections", F.col("sections.n_tokens")), expected)


def test_fields_are_encoded_together_and_aggregated_by_name(spark, vocabulary):
    rows = [
        ("a", "Hello world", "One two three"),
        ("a", None, "One"),
        ("b", "Hello", None),
    ]
    records_df = spark.createDataFrame(rows, "source string, title string, body string")
    text, sections = token_counts.join_fields({"title": "title", "body": "body"})
    docs_df = records_df.withColumn("text", text)
    counts_df = token_counts.count_tokens(
        docs_df, vocabulary, sections, carry=["source"]
    )
    assert_rows(
        token_counts.section_totals(counts_df, ["source"]),
        [("a", "title", 2), ("a", "body", 4), ("a", None, 2)]
        + [("b", "title", 1), ("b", "body", 0), ("b", None, 1)],
    )


def test_prose_sections_cover_entire_text(spark, vocabulary):
    docs_df = make_documents_df(
        spark, [(1, "It rains. We stay in.\nThe end"), (2, "No stop"), (None, None)]
    )
    counts_df = token_counts.count_tokens(
        docs_df, vocabulary, token_counts.prose_sections()
    )
    assert_rows(
        counts_df.withColumn("sections", F.col("sections.n_tokens")),
        [(1, 10, 1, 0, [3, 5, 2]), (2, 2, 0, 0, [2, 0, 0]), (None, 0, 0, 0, [0, 0, 0])],
    )


def test_null_sections_and_bounds_get_no_tokens(spark, vocabulary):
    sections = F.expr(
        "if(doc_id = 1, null, array(null, ('a', null, 5), ('b', 0, null)))"
    )
    docs_df = make_documents_df(spark, [(1, "Hello world"), (2, "Hello world")])
    counts_df = token_counts.count_tokens(docs_df, vocabulary, sections)
    assert_rows(
        counts_df.select("n_unassigned", "sections.n_tokens"), [(2, []), (2, [0, 0, 0])]
    )


def test_tokenizes_very_long_whitespace_run(vocabulary):
    assert vocabulary.token_sizes(" " * 1_100_000 + "end").sum() == 1_100_003
