"""Token counts per document, attributed to its fields or sections.

Encoding sections separately produces boundary tokens that differ from what a model sees, and
counts that do not add up. Instead, each document is encoded once, as a whole. Token character
spans are then range-joined to section spans, and a boundary rule assigns tokens that overlap
multiple sections. Both sides of the join are in the same row, so no shuffle is needed.
"""

import base64
from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dailylake.llm.arrays import (
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    build_struct_lists,
)
from dailylake.llm.documents import map_texts, text_of
from dailylake.llm.words import byte_to_char_offsets
from dailylake.schemas import BIGINT, STRING, build_schema

# How to assign a token that overlaps multiple sections: to the one containing most of its
# characters, its first character, or its last. Ties go to the section listed first.
BOUNDARY_RULES = ("majority", "first", "last")
# The pre-tokenization pattern used by the common 50k byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A section covers the zero-based, half-open character range ``[start, end)``.
SECTION_SCHEMA = build_schema(name=STRING, start=BIGINT, end=BIGINT)
_TOKEN_COUNTS_SCHEMA = build_schema(
    n_tokens=BIGINT,
    n_crossing=BIGINT,
    n_unassigned=BIGINT,
    sections=ArrayType(build_schema(SECTION_SCHEMA, n_tokens=BIGINT)),
)


class TiktokenVocabulary:
    """A byte-level BPE vocabulary in ``tiktoken`` format, with no special tokens."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = pattern
        self._sizes = np.zeros(max(self._ranks.values()) + 1, np.int32)
        self._sizes[list(self._ranks.values())] = list(map(len, self._ranks))

    def token_sizes(self, text: str) -> np.ndarray:
        """Return the byte length of each token in ``text``."""
        try:
            return self._sizes[self._encoding.encode_to_numpy(text)]
        except ValueError:
            # tiktoken's regex engine fails on a run of a million characters of the same class.
            pretokens = regex.findall(self._pattern, text)
            return self._sizes[
                np.concatenate(list(map(self._unsplit.encode_to_numpy, pretokens)))
            ]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._splitting_by(self._pattern)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._splitting_by("(?s).+")

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def count_tokens(
    docs: DataFrame,
    vocabulary: TiktokenVocabulary,
    sections: Column,
    rule: str = "majority",
    carry: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, ``n_tokens``, and ``sections`` with their token counts.

    ``sections`` is an array of ``SECTION_SCHEMA`` structs, e.g. from ``prose_sections`` or
    ``join_fields``; sections may overlap or leave gaps. ``n_crossing`` counts tokens that overlap
    multiple sections and were assigned by ``rule``, and ``n_unassigned`` counts those that overlap
    none. The section counts plus ``n_unassigned`` sum to ``n_tokens``.

    Null or empty text has no tokens, a null array has no sections, and a section with a null bound
    is empty. Bounds are clipped to the text. Null ids and duplicate rows pass through.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(
            f"the rule is one of {', '.join(BOUNDARY_RULES)}, not {rule!r}"
        )
    count_batch = partial(_count_section_tokens, vocabulary=vocabulary, rule=rule)
    return map_texts(
        docs,
        count_batch,
        _TOKEN_COUNTS_SCHEMA,
        carry,
        [sections.cast(ArrayType(SECTION_SCHEMA))],
    )


def section_totals(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum tokens by ``group_cols`` and section ``name``; unassigned tokens get a null name."""
    section_counts = F.transform(
        "sections", lambda section: section.dropFields("start", "end")
    )
    unassigned = F.expr("struct(string(NULL) AS name, n_unassigned AS n_tokens)")
    exploded_df = counts_df.select(
        *group_cols, F.inline(F.array_append(section_counts, unassigned))
    )
    return exploded_df.groupBy(*group_cols, "name").agg(
        F.sum("n_tokens").alias("n_tokens")
    )


def join_fields(
    fields: Mapping[str, Column | str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate fields, treating nulls as empty; return the text and one section per field."""
    texts = [text_of(field) for field in fields.values()]
    sections, start = [], F.lit(0)
    for name, text in zip(fields, texts):
        sections.append(_section_struct(name, start, start + F.length(text)))
        start = start + F.length(text) + len(separator)
    return F.concat_ws(separator, *texts), F.array(*sections)


def prose_sections(column: Column | str = "text") -> Column:
    """Return sections for the first sentence, the rest of the first line, and the remaining text."""
    text = text_of(column)
    first_line = F.substring_index(text, "\n", 1)
    line_end = F.least(F.length(first_line) + 1, F.length(text))
    terminator_pos = F.nullif(F.regexp_instr(first_line, F.lit("[.!?] ")), F.lit(0))
    sentence_end = F.coalesce(terminator_pos + 1, line_end)
    return F.array(
        _section_struct("opening", F.lit(0), sentence_end),
        _section_struct("lead", sentence_end, line_end),
        _section_struct("body", line_end, F.length(text)),
    )


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _count_section_tokens(
    texts: pa.Array, sections: pa.ListArray, vocabulary: TiktokenVocabulary, rule: str
) -> tuple:
    # Character offsets are relative to the whole chunk, so a single join covers all its texts.
    strings = texts.to_pylist()
    token_sizes = [vocabulary.token_sizes(text) for text in strings]
    token_offsets = counts_to_offsets([len(sizes) for sizes in token_sizes])
    byte_offsets = counts_to_offsets(np.concatenate(token_sizes))
    char_offsets = byte_to_char_offsets("".join(strings).encode())
    # A token containing only part of a multi-byte character spans that whole character.
    token_spans = (
        char_offsets[byte_offsets[:-1] + 1] - 1,
        char_offsets[byte_offsets[1:]],
    )

    text_offsets = counts_to_offsets([len(text) for text in strings])
    text_ids = offsets_to_segment_ids(
        counts_to_offsets(pc.list_value_length(sections).fill_null(0).to_numpy())
    )
    names, starts, ends = sections.flatten().flatten()
    text_lengths = np.diff(text_offsets)[text_ids]
    clipped_ends = np.clip(ends.fill_null(0).to_numpy(), 0, text_lengths)
    clipped_starts = np.clip(
        pc.coalesce(starts, clipped_ends).to_numpy(), 0, clipped_ends
    )
    section_spans = (
        clipped_starts + text_offsets[text_ids],
        clipped_ends + text_offsets[text_ids],
    )

    counts, n_overlaps = _assign_tokens_to_sections(token_spans, section_spans, rule)
    return (
        np.diff(token_offsets),
        segment_sums(n_overlaps > 1, token_offsets),
        segment_sums(n_overlaps == 0, token_offsets),
        build_struct_lists(
            text_ids, len(texts), name=names, start=starts, end=ends, n_tokens=counts
        ),
    )


def _assign_tokens_to_sections(
    token_spans: tuple, section_spans: tuple, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per section and the number of sections each token overlaps."""
    (token_starts, token_ends), (starts, ends) = token_spans, section_spans
    first_tokens = np.searchsorted(token_ends, starts, "right")
    counts = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_tokens, 0
    )
    tokens = concat_ranges(first_tokens, counts)
    sections = np.repeat(np.arange(len(counts)), counts)
    n_overlaps = np.bincount(tokens, minlength=len(token_starts))

    is_crossing = n_overlaps[tokens] > 1
    tokens = tokens[is_crossing]
    sections = sections[is_crossing]
    overlap_starts = np.maximum(token_starts[tokens], starts[sections])
    overlap_ends = np.minimum(token_ends[tokens], ends[sections])
    order = np.lexsort(
        [
            {
                "majority": overlap_starts - overlap_ends,
                "first": overlap_starts,
                "last": -overlap_ends,
            }[rule],
            tokens,
        ]
    )
    rejected_sections = np.delete(sections[order], run_offsets(tokens[order])[:-1])
    return counts - np.bincount(rejected_sections, minlength=len(counts)), n_overlaps
