"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dailylake.llm.arrays import mix, counts_to_offsets, concat_ranges, segment_sums

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _make_translation_table(separators: str, lower: bool) -> bytes:
    from_chars, to_chars = (
        (string.ascii_uppercase, string.ascii_lowercase) if lower else ("", "")
    )
    return bytes.maketrans(
        (from_chars + separators).encode(), (to_chars + " " * len(separators)).encode()
    )


# Tokenization and normalization modes, as ``bytes.translate`` tables that map separators to
# spaces. They affect only ASCII; every other character is part of a word.
_NOT_ALPHANUMERIC = "".join(char for char in map(chr, range(128)) if not char.isalnum())
PRESERVE_CASE = _make_translation_table(string.whitespace, lower=False)
LOWER_CASE = _make_translation_table(string.whitespace, lower=True)
LOWER_ALPHANUMERIC = _make_translation_table(_NOT_ALPHANUMERIC, lower=True)
LOWER_LETTERS = _make_translation_table(_NOT_ALPHANUMERIC + string.digits, lower=True)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds every word followed by one space, ``starts`` holds the byte offset of each word
    in ``data``, and ``offsets`` holds the word offset of each text.
    """

    data: bytes
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation_table: bytes = PRESERVE_CASE
    ) -> "Words":
        """Normalize texts with ``translation_table`` and split them on its separators."""
        data, text_bounds = concat_utf8(texts)
        chars = np.frombuffer(data.translate(translation_table), np.uint8)
        starts, ends = word_bounds(chars)
        keep_mask = chars != SPACE
        keep_mask[ends] = True
        offsets = np.searchsorted(starts, text_bounds)
        return cls(
            chars[keep_mask].tobytes(), counts_to_offsets(ends - starts + 1), offsets
        )

    @classmethod
    def unpack(cls, data: bytes, counts: np.ndarray) -> "Words":
        """Deserialize words, each followed by one space, into texts of ``counts[i]`` words."""
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == SPACE)
        return cls(data, np.append(0, ends + 1), counts_to_offsets(counts))

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def text_end(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset, in words, of the text containing each given word."""
        return self.offsets[self.text_of(word_indices) + 1]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def phrases(self, start_indices: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
        """Yield ``counts[i]`` words from each ``start_indices[i]``, joined by single spaces."""
        data = self.data
        starts = self.starts[start_indices]
        ends = self.starts[start_indices + counts] - 1
        return (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        return span_hashes(self.data, self.starts[:-1], np.diff(self.starts) - 1)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the batch's distinct words."""
        encoded = self._with_spaces().dictionary_encode()
        return encoded.indices.to_numpy(), pc.ascii_rtrim(encoded.dictionary, " ")

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or ``len(vocabulary)`` if it is out of vocabulary."""
        indices = pc.index_in(self._with_spaces(), _append_space(vocabulary))
        return indices.fill_null(len(vocabulary)).to_numpy()

    def _with_spaces(self) -> pa.Array:
        buffers = pa.py_buffer(self.starts), pa.py_buffer(self.data)
        return pa.LargeStringArray.from_buffers(len(self), *buffers)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII characters other than letters and marks with spaces.

    Character offsets are preserved.
    """
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " ")


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, each followed by a space; return the bytes and text offsets."""
    padded_texts = _append_space(texts)
    offsets = counts_to_offsets(pc.binary_length(padded_texts).to_numpy())
    return padded_texts.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def word_bounds(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of space-delimited words; ``chars`` must end with a space."""
    edges = np.flatnonzero(np.diff(chars != SPACE, prepend=False))
    return edges[0::2], edges[1::2]


def byte_to_char_offsets(data: bytes) -> np.ndarray:
    """Map each UTF-8 byte offset, including the end, to the count of characters starting before it."""
    return counts_to_offsets((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span of ``data``, reading it in eight-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]) * (
            2 * remaining + 1
        ).view(np.uint64)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_blocks)
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_hashes = hash_blocks(
        starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
    )
    hashes[long_spans] += segment_sums(tail_hashes, counts_to_offsets(n_tail_blocks))
    return hashes


def _append_space(texts: pa.Array) -> pa.Array:
    empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    return pc.binary_join_element_wise(texts.cast(pa.large_string()), empty, space)
