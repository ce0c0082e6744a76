"""Score document quality with a classifier trained on labelled examples.

Word vectors are learned from the full corpus without labels. The network that classifies the
pooled vectors is small, so it is trained on a bounded sample and then sent to the scoring tasks.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from dailylake.llm.documents import DOC_KEY, key_columns, map_texts
from dailylake.llm.network import Network, train_network
from dailylake.llm.random_indexing import (
    N_FEATURES,
    pool_word_vectors,
    fit_word_vectors,
)
from dailylake.schemas import DOUBLE, build_schema

_FEATURES_SCHEMA = build_schema(features=ArrayType(FloatType()))


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier network, 4 MiB in total regardless of corpus size."""

    vectors: np.ndarray
    network: Network


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the network on the labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values, null ids and
    labels with no matching document are ignored, and labels are deduplicated. Training uses the
    ``max_examples`` rows with the lowest id hash. With no examples, every score is 0.5.
    """
    vectors = fit_word_vectors(docs)
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sample_order = F.xxhash64("doc_id"), "quality"
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = F.broadcast(
        matched_labels.orderBy(*sample_order).limit(max_examples)
    )
    examples = map_texts(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"),
        partial(_extract_features, vectors=vectors),
        _FEATURES_SCHEMA,
        carry=["doc_id", "quality", *key_columns()],
    )
    # Reapply the limit, since duplicate document ids can fan out the join.
    table = examples.orderBy(*sample_order, *DOC_KEY).limit(max_examples).toArrow()
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    return QualityModel(vectors, train_network(features, table["quality"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is good quality.

    The score depends only on the text. Null and empty texts both score as a text with no words.
    Null ids and duplicate rows are preserved.
    """
    return map_texts(
        docs, partial(_score_texts, model=model), build_schema(score=DOUBLE)
    )


def _extract_features(texts: pa.Array, vectors: np.ndarray) -> list[list[np.ndarray]]:
    return [list(pool_word_vectors(texts, vectors))]


def _score_texts(texts: pa.Array, model: QualityModel) -> list[np.ndarray]:
    # Round for reproducibility: a matrix product's last digits depend on other rows in the batch.
    return [
        model.network.probabilities(pool_word_vectors(texts, model.vectors)).round(9)
    ]
