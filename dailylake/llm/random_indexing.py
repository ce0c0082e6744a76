"""Learn word vectors by random indexing (Kanerva et al., 2000) and pool them per document.

Every word has two fixed, sparse random index vectors, for left and right context. A word's vector
is the sum of its neighbours' index vectors over the whole corpus. This takes one pass, and tasks
pre-aggregate their sums before the shuffle. Words are hashed into a fixed number of slots, which
bounds the table size regardless of vocabulary size.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dailylake.llm.arrays import mix, concat_ranges, run_offsets
from dailylake.llm.documents import split_batches, text_of
from dailylake.llm.words import concat_utf8, span_hashes
from dailylake.schemas import BIGINT, INT, build_schema

N_SLOTS = 1 << 15
N_DIMENSIONS = 32
# Three pooled word vectors plus three word count statistics.
N_FEATURES = 3 * N_DIMENSIONS + 3

_CONTEXT_SUMS_SCHEMA = build_schema(slot=INT, vector=ArrayType(BIGINT))
# Preserve case and treat each run of punctuation as a word, since both are quality signals.
_BLANK, _PUNCTUATION, _LETTER = range(3)
_BYTE_CLASS_TABLE = bytes(
    (
        _BLANK
        if char in string.whitespace
        else _PUNCTUATION if char in string.punctuation else _LETTER
    )
    for char in map(chr, range(256))
)


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit one mean-centred, L2-normalized vector per slot on all texts; unused slots are zero."""
    partial_sums = docs.select(text_of()).mapInArrow(
        _sum_contexts, _CONTEXT_SUMS_SCHEMA
    )
    totals = [F.sum(F.col("vector")[dimension]) for dimension in range(N_DIMENSIONS)]
    slots, *columns = (
        partial_sums.groupBy("slot").agg(*totals).toArrow().sort_by("slot").columns
    )
    normalized = _l2_normalize_rows(
        np.column_stack([column.to_numpy() for column in columns]).astype(float)
    )
    vectors = np.zeros((N_SLOTS, N_DIMENSIONS), np.float32)
    # Subtract the mean: the most frequent neighbours are common to all words and carry no signal.
    vectors[slots.to_numpy()] = _l2_normalize_rows(
        normalized - normalized.sum(axis=0) / max(len(normalized), 1)
    )
    return vectors


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute ``N_FEATURES`` features per text, all zero for a text with no words.

    The features are the mean and standard deviation of the word vectors, their mean weighted by
    squared term frequency, the log word count, the log type-token ratio and the relative
    frequency of the most common word.
    """
    slots, offsets = _hash_words_to_slots(texts)
    features = np.zeros((len(texts), N_FEATURES), np.float32)
    for row, word_slots in zip(features, np.split(slots, offsets[1:-1])):
        if len(word_slots):
            unique_slots, counts = np.unique(word_slots, return_counts=True)
            word_vectors = vectors[unique_slots]
            freqs = (counts / len(word_slots)).astype(np.float32)
            mean = freqs @ word_vectors
            weighted_mean = freqs**2 @ word_vectors / (freqs @ freqs)
            std = np.sqrt(np.maximum(freqs @ word_vectors**2 - mean**2, 0))
            count_stats = (
                np.log(len(word_slots)),
                np.log(len(unique_slots) / len(word_slots)),
                freqs.max(),
            )
            row[:] = np.concatenate([mean, std, weighted_mean, count_stats])
    return features


def _hash_words_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = concat_utf8(texts)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    runs = run_offsets(byte_classes)
    is_word = byte_classes[runs[:-1]] != _BLANK
    starts = runs[:-1][is_word]
    hashes = span_hashes(data, starts, np.diff(runs)[is_word])
    return (hashes >> np.uint64(33)).astype(np.int32) % N_SLOTS, np.searchsorted(
        starts, text_offsets
    )


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Each index vector is +1 in one dimension and -1 in another, looked up by [side, sign, slot].
    dimensions = (
        mix(np.arange(4 * N_SLOTS)).reshape(2, 2, N_SLOTS).astype(np.uint8)
        % N_DIMENSIONS
    )
    sums = np.zeros((N_SLOTS, N_DIMENSIONS), np.int64)
    for chunk in split_batches(batches):
        slots, offsets = _hash_words_to_slots(chunk.column(0))
        bigram_starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - 1, 0))
        bigrams = slots[bigram_starts].astype(np.intp), slots[bigram_starts + 1].astype(
            np.intp
        )
        for (words, neighbours), (positive_dims, negative_dims) in zip(
            (bigrams, bigrams[::-1]), dimensions
        ):
            row_offsets = words * N_DIMENSIONS
            np.add.at(sums.ravel(), row_offsets + positive_dims[neighbours], 1)
            np.add.at(sums.ravel(), row_offsets + negative_dims[neighbours], -1)
    used_slots = np.flatnonzero(sums.any(axis=1)).astype(np.int32)
    offsets = np.arange(len(used_slots) + 1, dtype=np.int32) * N_DIMENSIONS
    vectors = pa.ListArray.from_arrays(offsets, sums[used_slots].ravel())
    yield pa.record_batch([used_slots, vectors], _CONTEXT_SUMS_SCHEMA.names)


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
