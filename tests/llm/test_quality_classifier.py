"""Tests for the quality classifier and its components, evaluated on held-out examples."""

import random

import numpy as np
import pyarrow as pa

from dailylake.llm.network import train_network
from dailylake.llm.quality_classifier import fit_quality_model, score_quality
from dailylake.llm.queries import predicted_quality
from dailylake.llm.random_indexing import (
    N_DIMENSIONS,
    pool_word_vectors,
    fit_word_vectors,
)
from tests.comparing import fetch_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_word_vectors_capture_shared_context_regardless_of_partitioning(spark):
    rng = random.Random(0)
    templates = {"the {} sleeps": ["cat", "dog"], "we {} home": ["walk", "drive"]}
    texts = [
        template.format(rng.choice(words))
        for template, words in [*templates.items()] * 50
    ]
    docs_df = make_documents_df(
        spark, list(enumerate([*texts, generate_text(0, 2000)]))
    )
    vectors = fit_word_vectors(docs_df.coalesce(1))
    cat, dog, walk = pool_word_vectors(pa.array(["cat", "dog", "walk"]), vectors)[
        :, :N_DIMENSIONS
    ]
    assert cat @ dog > 0.95 > 0.6 > cat @ walk
    assert np.array_equal(fit_word_vectors(docs_df.repartition(5)), vectors)


def test_network_learns_noisy_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.choice([-1.0, 1.0], (8000, 2)) + rng.normal(0, 0.1, (8000, 2))
    true_labels = features[:, 0] * features[:, 1] > 0
    noisy_labels = (true_labels ^ (rng.random(8000) < 0.2)).astype(int)
    scores = train_network(features[:6000], noisy_labels[:6000]).probabilities(
        features[6000:]
    )
    assert ((scores >= 0.5) == true_labels[6000:]).all()
    assert abs(np.maximum(scores, 1 - scores).mean() - 0.8) < 0.03


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = dict(fetch_rows(sample_dir, "SELECT doc_id, quality FROM labels"))
    predictions = predicted_quality(spark, sample_dir).filter("held_out").collect()
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in true_labels
    ]
    assert (
        sum(label == predicted for label, predicted in pairs) > 0.92 * len(pairs) > 100
    )
    assert pairs.count((0, 0)) > 2 * pairs.count((0, 1))


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (n, generate_text(n, 30).replace(" ", " " if n % 2 else " $$$ "))
        for n in range(60)
    ]
    rows += [*make_edge_case_rows(), rows[1], (None, rows[1][1])]
    labels = [
        *((n, n % 2) for n in range(40)),
        (1, 1),
        (None, 0),
        (41, None),
        (43, 7),
        (9999, 0),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    scored_rows = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, max_examples=30)
    ).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[n] >= 0.5 for n in range(40, 60)] == [False, True] * 10
    assert scores[None] == scores[1]
    assert scores[1000] == scores[1001] == scores[1002]


def test_network_predicts_one_half_without_training_data():
    network = train_network(np.zeros((0, 3)), np.zeros(0, int))
    assert network.probabilities(np.eye(3)).tolist() == [0.5] * 3
