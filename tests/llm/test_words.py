"""Tests for array helpers and word splitting against pure-Python references."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dailylake.llm import arrays
from dailylake.llm.documents import split_batches, map_texts
from dailylake.llm.words import Words
from dailylake.schemas import STRING, build_schema
from tests.llm.corpora import split_words

no_deadline = settings(deadline=None, database=None)
small_int_arrays = st.lists(st.integers(0, 2), max_size=40).map(
    lambda values: np.array(values, int)
)


@no_deadline
@given(st.lists(st.text("ab é\n\t\x00\u00a0😀", max_size=30), min_size=1))
def test_splits_words_on_whitespace(texts):
    words = Words.split(pa.array(["sliced away", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    word_ids, vocabulary = words.numbered()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert vocabulary.take(word_ids).to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(words.hashes()))
        == len(vocabulary)
    )


def test_long_words_that_differ_anywhere_hash_differently():
    variants = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)]
    assert len(set(Words.split(pa.array(variants)).hashes())) == len(variants)


@no_deadline
@given(small_int_arrays, st.integers(1, 7))
def test_sliding_window_minimum(values, window_size):
    expected = [
        min(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert (
        arrays.sliding_window_extrema(np.minimum, values, window_size).tolist()
        == expected
    )


def assert_groups_are_exact(symbols, window_size):
    starts = np.arange(max(len(symbols) - window_size + 1, 0))
    expected = defaultdict(list)
    for start in starts:
        expected[tuple(symbols[start : start + window_size])].append(start)
    duplicate_starts, offsets = arrays.find_duplicate_windows(
        symbols, starts, window_size
    )
    groups = [
        sorted(duplicate_starts[begin:end]) for begin, end in zip(offsets, offsets[1:])
    ]
    assert sorted(groups) == sorted(
        group for group in expected.values() if len(group) > 1
    )


@no_deadline
@given(small_int_arrays, st.integers(1, 5))
def test_groups_duplicate_windows(symbols, window_size):
    assert_groups_are_exact(symbols, window_size)


def test_hash_collisions_do_not_merge_distinct_windows(monkeypatch):
    monkeypatch.setattr(arrays, "mix", lambda values: (values % 2).astype(np.uint64))
    assert_groups_are_exact(np.random.default_rng(0).integers(4, size=300), 4)


def test_split_batches_preserves_rows_and_approximates_target_size():
    texts = ["x" * 900] * 50 + ["y" * 50_000] + [""] * 500
    chunks = list(split_batches([pa.record_batch([texts], ["text"])], 5000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= 40


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # Synthetic corrupt text: 0xFF is not valid UTF-8.
    docs_df = spark.range(1).selectExpr("id AS doc_id", "unhex('61FF62') AS text")
    assert (
        map_texts(docs_df, lambda texts: [texts], build_schema(seen=STRING))
        .first()
        .seen
        == "a\ufffdb"
    )
