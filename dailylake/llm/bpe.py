"""Byte-pair encoding and decoding (Sennrich et al., 2016) with a given vocabulary.

Vocabularies are loaded from ``tokenizers`` JSON files. Token ids match that library's output
without added special tokens, truncation or padding. This module applies the merges itself and
caches the result for each distinct word within a task.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer

from dailylake.functions.text import WHITE_SPACE
from dailylake.llm.arrays import counts_to_offsets
from dailylake.llm.documents import map_texts
from dailylake.schemas import INT, STRING, build_schema

_ENCODED_SCHEMA = build_schema(token_ids=ArrayType(INT))
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_LENGTH = 64
_DECODE_BATCH_ROWS = 256
# A word and its leading whitespace. No token in a supported vocabulary spans two such words.
_WORD_WITH_LEADING_SPACE_RE = re.compile(
    f"[{WHITE_SPACE}]*+[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
)

# Normalizer and pre-tokenizer steps of the supported formats: with and without end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_PRETOKENIZER_RE = regex.compile(_WORD_PATTERN)
# Matches anything except the Latin characters that behave the same in all Unicode versions.
_NON_LATIN_RE = re.compile("[^\t-\r -ɏ]")

# Byte-level alphabet: printable bytes represent themselves; the rest use code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + offset): byte for offset, byte in enumerate(_UNPRINTABLE_BYTES)
}


class Vocabulary:
    """The tokens and merges of a byte-level BPE file, with or without an end-of-word suffix."""

    def __init__(self, path: str):
        self._settings = json.loads(Path(path).read_text(encoding="utf-8"))
        model = self._settings.pop("model")
        _check_supported(self._settings, model)
        token_to_id = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._has_word_ends = bool(suffix)
        self._added = {
            token["content"]: token["id"] for token in self._settings["added_tokens"]
        }
        self._tokens = {
            token_id: token for token, token_id in (token_to_id | self._added).items()
        }
        # Merge ranks by left and right symbol. The extra entry at index -1 is for removed symbols.
        self._ranks = [{} for _ in range(max(self._tokens) + 2)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[token_to_id[left]][token_to_id[right]] = rank
        self._merged = [token_to_id[left + right] for left, right in merges]
        chars = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner = [token_to_id[char] for char in chars]
        self._final = [token_to_id[char + suffix] for char in chars]

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, _Memo)
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens in the text map to their own ids."""
        encode_word = self._ids_of_word.__getitem__
        packed = [
            b"".join(map(encode_word, _WORD_WITH_LEADING_SPACE_RE.findall(text)))
            for text in texts.to_pylist()
        ]
        offsets = counts_to_offsets([len(ids) // 4 for ids in packed]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids.

        As in the ``tokenizers`` library, if the file defines no decoder, the raw vocabulary
        tokens are joined with spaces.
        """
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        is_known = np.isin(ids, self._known_ids, kind="table")
        offsets = counts_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        offsets = counts_to_offsets(is_known)[offsets].astype(np.int32)
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids[is_known]))
        if self._settings["decoder"] is None:
            return pc.binary_join(tokens, " ")
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _merge(self, pretoken: bytes) -> bytes:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merge applies.

        Symbols form a doubly linked list, and a heap holds ``rank * size + pos`` for each pair.
        A merge invalidates the adjacent entries, which stay in the heap and are skipped on pop.
        """
        ranks = self._ranks
        merged_ids = self._merged
        size = len(pretoken)
        # -1 is the sentinel for the end of the list and for symbols removed by a merge.
        symbols = [*map(self._inner.__getitem__, pretoken), -1]
        symbols[-2] = self._final[pretoken[-1]]
        prev_pos = [*range(-1, size)]
        next_pos = [*range(1, size + 1)]
        pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)]
        heap = [
            rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            if pair_ranks[pos] != rank:
                continue
            removed, left = next_pos[pos], prev_pos[pos]
            symbols[removed], pair_ranks[removed] = -1, None
            symbols[pos] = symbol = merged_ids[rank]
            next_pos[pos] = right = next_pos[removed]
            prev_pos[right] = pos
            pair_ranks[left] = rank = ranks[symbols[left]].get(symbol)
            if rank is not None:
                heappush(heap, rank * size + left)
            pair_ranks[pos] = rank = ranks[symbol].get(symbols[right])
            if rank is not None:
                heappush(heap, rank * size + pos)
        return array("i", [symbol for symbol in symbols if symbol >= 0]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        encode_pretoken = self._ids_of_piece.__getitem__
        first, *rest = self._added_pattern.split(word)
        ids = list(map(encode_pretoken, self._pieces(first)))
        for token, text in zip(rest[0::2], rest[1::2]):
            ids += [
                array("i", [self._added[token]]).tobytes(),
                *map(encode_pretoken, self._pieces(text)),
            ]
        return b"".join(ids)

    def _pieces(self, word: str) -> list[bytes]:
        """Normalize a word and split it into pre-tokens, the units that merges are applied to."""
        if self._has_word_ends and not _NON_LATIN_RE.search(word):
            word = word.lower().lstrip(" ")
            pretokens = [word] if word.isalpha() else _PRETOKENIZER_RE.findall(word)
            return [pretoken.encode() for pretoken in pretokens]
        # Character classes, casing and composition depend on the Unicode version, so delegate
        # anything beyond plain Latin to the tokenizers library, which defines the file format.
        tokenizer = self._library_steps
        word = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        pretokens = tokenizer.pre_tokenizer.pre_tokenize_str(word)
        return [bytes(map(_CHAR_TO_BYTE.get, pretoken)) for pretoken, _ in pretokens]

    @cached_property
    def _ids_of_word(self) -> "_Memo":
        return _Memo(self._encode_word)

    @cached_property
    def _ids_of_piece(self) -> "_Memo":
        return _Memo(self._merge)

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _library_steps(self) -> Tokenizer:
        empty_vocab = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        return Tokenizer.from_str(json.dumps(self._settings | empty_vocab))

    @cached_property
    def _known_ids(self) -> np.ndarray:
        return np.fromiter(self._tokens, np.int32)

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens = [
            self._tokens.get(token_id, "") for token_id in range(max(self._tokens) + 1)
        ]
        if self._settings["decoder"] is None:
            return pa.array(tokens)
        return pa.array(
            (
                token.encode()
                if token in self._added
                else bytes(map(_CHAR_TO_BYTE.get, token))
            )
            for token in tokens
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row; null or empty text yields no tokens.

    Rows are encoded independently, so null ids and duplicate rows are preserved.
    """
    return map_texts(docs, lambda texts: [vocabulary.encode(texts)], _ENCODED_SCHEMA)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` text for each row; null ``token_ids`` yield empty text."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                doc_ids, token_ids = batch.slice(start, _DECODE_BATCH_ROWS).columns
                yield pa.record_batch(
                    [doc_ids, vocabulary.decode(token_ids)], ["doc_id", "decoded"]
                )

    df = encoded_df.select("doc_id", F.col("token_ids").cast(ArrayType(INT)))
    return df.mapInArrow(
        decode_batches, build_schema(df.select("doc_id").schema, decoded=STRING)
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``encode`` and ``decode`` columns in one pass, to inspect a model's input."""

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        token_ids = vocabulary.encode(texts)
        return token_ids, vocabulary.decode(token_ids)

    return map_texts(docs, round_trip, build_schema(_ENCODED_SCHEMA, decoded=STRING))


class _Memo(dict):
    """A cache of a method's results by argument, cleared when full to bound memory use."""

    def __init__(self, method: Callable):
        # A weak reference avoids a cycle that would keep a finished task's cache until the next GC.
        self._method = WeakMethod(method)

    def __missing__(self, key):
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        result = self._method()(key)
        if len(key) <= _MAX_CACHED_WORD_LENGTH:
            self[key] = result
        return result


def _check_supported(settings: dict, model: dict) -> None:
    steps = []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        steps += (
            settings[stage].get(steps_key, [settings[stage]]) if settings[stage] else []
        )
    expected_steps = (
        _WORD_END_STEPS if model.get("end_of_word_suffix") else _BYTE_LEVEL_STEPS
    )
    steps_match = len(steps) == len(expected_steps) and all(
        expected | {name: actual[name] for name in expected.keys() & actual.keys()}
        == expected
        for expected, actual in zip(expected_steps, steps)
    )
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    model_supported = "merges" in model and not any(map(model.get, unsupported_options))
    decoder_supported = (
        settings["decoder"] is None or settings["decoder"]["type"] == "ByteLevel"
    )
    if not (steps_match and model_supported and decoder_supported):
        raise ValueError(
            "only byte-level BPE files, with or without word ends, are supported"
        )
