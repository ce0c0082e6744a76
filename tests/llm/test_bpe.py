"""Tests of BPE encoding and decoding against the reference ``tokenizers`` library."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dailylake.llm import bpe
from dailylake.llm.tables import vocabulary_path
from tests.comparing import assert_rows, fetch_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aAsSéİΣσß'’ \n\t\x00\x1c\x85\u00a0\u00ad\u0301\u180e\u2028²½7.!_😀漢",
    *["'ll", "'RE", "  ", "aaaa", "the", "</w>"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = vocabulary_path(request.param)
    return bpe.Vocabulary(path), Tokenizer.from_file(path)


def round_trip_with_library(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_same_as_library(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    decoded = vocabulary.decode(ids)
    for text, *actual in zip(texts, ids.to_pylist(), decoded.to_pylist(), strict=True):
        assert tuple(actual) == round_trip_with_library(reference, text), ascii(text)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map("".join)
)
def test_encode_and_decode_match_reference_for_arbitrary_text(both, text):
    assert_same_as_library(both, [text])


def test_latin_character_classification_matches_reference(both):
    assert_same_as_library(
        both, [f"a{char}'s {char}{char}!" for char in map(chr, range(0x400))]
    )


def test_encodes_documents_without_truncation(spark, sample_dir, both):
    vocabulary, reference = both
    rows = fetch_rows(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id LIMIT 100"
    )
    rows += [*make_edge_case_rows(), (None, "No id"), (None, "No id")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [
        (doc_id, *round_trip_with_library(reference, text)) for doc_id, text in rows
    ]
    assert_rows(bpe.encode_and_decode(docs, vocabulary), expected)


def test_round_trip_is_lossless_without_end_of_word_suffix(spark):
    vocabulary = bpe.Vocabulary(vocabulary_path("byte_bpe_50k.json"))
    rows = make_edge_case_rows()
    decoded = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert_rows(decoded, [(doc_id, text or "") for doc_id, text in rows])


def test_decode_skips_null_and_unknown_ids(both):
    vocabulary, reference = both
    ids = pa.array([None, [], [70, None, -1, 10**6, 71]], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == ["", "", reference.decode([70, 71])]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(vocabulary_path("byte_bpe_50k.json")).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="only byte-level"):
        bpe.Vocabulary(str(tmp_path / "other.json"))
