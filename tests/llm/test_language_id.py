"""Tests for language identification on held-out documents and synthetic mixed-language text."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailylake.llm.arrays import counts_to_offsets
from dailylake.llm.language_id import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
)
from dailylake.llm.queries import predicted_languages
from tests.comparing import assert_rows, fetch_rows
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns

ALPHABETS = {"soft": "aeilmnou", "hard": "aekprstz", "greek": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(0, 3000, letters), lang) for lang, letters in ALPHABETS.items()
    ]
    rows += [rows[0], (None, "soft"), (generate_text(1, 50), None), ("123", "digits")]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_viterbi_finds_optimal_path_for_each_text():
    rng = np.random.default_rng(0)
    offsets = counts_to_offsets(rng.integers(7, size=40))
    scores = rng.integers(-5, 1, (3, offsets[-1])).astype(np.float32)
    decoded = viterbi_decode(scores, offsets, penalty=2)

    def score_path(path, start):
        n_switches = sum(prev != curr for prev, curr in zip(path, path[1:]))
        return (
            sum(scores[state, start + i] for i, state in enumerate(path))
            - 2 * n_switches
        )

    for start, end in zip(offsets, offsets[1:]):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(decoded[start:end], start) == best_score


def test_segments_mixed_text_into_language_spans(spark, model):
    segments = [
        ("soft", generate_text(1, 20, ALPHABETS["soft"]).upper()),
        ("greek", "αβγ"),
        (
            "hard",
            f"{generate_text(2, 20, ALPHABETS['hard'])} lumino {generate_text(3, 20, ALPHABETS['hard'])}",
        ),
        ("soft", generate_text(4, 10, ALPHABETS["soft"])),
    ]
    text = "«1» " + " — 😀 ".join(segment for _, segment in segments)
    prediction = identify_languages(
        make_documents_df(spark, [(1, text)]), model
    ).first()
    assert [
        (lang, text[start:end]) for lang, start, end in prediction.spans
    ] == segments
    assert prediction.lang_pred == "hard"
    assert 0.5 < prediction.score < 0.65


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (4, "שלום עולם"),
        *[(None, "θ")] * 2,
    ]
    rows.append((5, generate_text(5, 50_000, ALPHABETS["greek"])))
    result_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    assert model.languages == ["soft", "greek", "hard"]
    assert_rows(
        result_df.select("doc_id", "lang_pred", F.round("score", 3), F.size("spans")),
        [
            (1, "und", 0.0, 0),
            (2, "und", 0.0, 0),
            (3, "und", 0.0, 0),
            (4, "soft", 0.0, 1),
        ]
        + [(None, "greek", 1.0, 1), (None, "greek", 1.0, 1), (5, "greek", 1.0, 1)],
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = dict(fetch_rows(sample_dir, "SELECT doc_id, lang FROM documents"))
    predictions = predicted_languages(spark, sample_dir).filter("held_out").collect()
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in predictions)
        > 0.95 * len(predictions)
        > 100
    )


def test_held_out_labels_do_not_leak_into_training(spark, write_corpus):
    split_rows = (
        spark.range(20)
        .select("id", F.crc32(F.col("id").cast("string")) % 4 == 2)
        .collect()
    )
    rows = [
        (doc_id, generate_text(doc_id, 30), "held" if is_held_out else "seen")
        for doc_id, is_held_out in split_rows
    ]
    result_df = predicted_languages(spark, write_corpus(documents=rows))
    assert_rows(
        result_df.select("doc_id", "held_out", "lang_pred"),
        [(*row, "seen") for row in split_rows],
    )
