"""Tests for the corpus pipeline, with one synthetic document per filtering decision."""

from hashlib import sha256

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dailylake.llm.documents import materialize_and_clean_shuffle
from dailylake.llm.queries import ENCODING_VOCABULARY
from dailylake.llm.tables import vocabulary_path
from tests.comparing import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LONG = generate_text(1, 20_000)
PASSAGE = generate_text(2, 60)
ITEM = generate_text(3, 25)
INPUT_ROWS = [
    (1, LONG),
    (1, LONG),
    (2, f"{LONG} changed"),
    (3, f"{generate_text(4, 30)} {PASSAGE}"),
    (4, f"{PASSAGE}\n{generate_text(5, 30)}"),
    (5, f"{generate_text(6, 30)} {ITEM}"),
    (6, "buy now " * 50),
    (7, None),
    (8, ""),
    (None, generate_text(7, 30)),
]
EXPECTED_ROWS = [(1, LONG), INPUT_ROWS[3], (4, generate_text(5, 30)), INPUT_ROWS[-1]]


def test_each_stage_filters_expected_rows_and_preserves_schema(spark, write_corpus):
    data_dir = write_corpus(benchmark=[(1, ITEM)])
    docs_df = with_conflicting_columns(
        make_documents_df(spark, INPUT_ROWS).withColumn("n_chars", F.length("text"))
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_and_clean_shuffle(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5],
        [0, 1, 3, 4, 5],
        [0, 1, 3, 4, 5],
        [0, 1, 3, 4],
    ]
    assert_rows(
        docs_df,
        [
            (doc_id, text, len(text), *CONFLICTING_COLUMN_NAMES)
            for doc_id, text in EXPECTED_ROWS
        ],
    )


def test_run_returns_token_ids_for_retained_documents(spark, write_corpus):
    tokenizer = Tokenizer.from_file(vocabulary_path(ENCODING_VOCABULARY))
    expected = []
    for doc_id, text in EXPECTED_ROWS:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        digests = [sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc_id, len(token_ids), *digests, token_ids))
    data_dir = write_corpus(documents=INPUT_ROWS, benchmark=[(1, ITEM)])
    assert_rows(corpus_pipeline.run(spark, data_dir), expected)


def test_run_returns_no_rows_for_empty_tables(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus()).collect() == []
