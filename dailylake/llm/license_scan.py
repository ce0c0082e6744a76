"""Find licence statements in documents by matching templates, in one pass without a shuffle."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dailylake.llm.arrays import build_struct_lists
from dailylake.llm.documents import map_texts
from dailylake.llm.license_templates import (
    LICENSE_TEMPLATES,
    MENTION_TEMPLATES,
    Template,
)
from dailylake.llm.token_automata import TokenAutomaton
from dailylake.llm.words import LOWER_ALPHANUMERIC, Words
from dailylake.schemas import BIGINT, DOUBLE, STRING, build_schema

_MATCH_SCHEMA = build_schema(
    first_word=BIGINT, n_words=BIGINT, label=STRING, confidence=DOUBLE
)
_SCAN_RESULT_SCHEMA = build_schema(n_words=BIGINT, matches=ArrayType(_MATCH_SCHEMA))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*MENTION_TEMPLATES, *LICENSE_TEMPLATES),
    passthrough_columns: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_columns``, ``n_words``, ``matches``, ``labels`` and ``score`` per row.

    Text is tokenized on non-alphanumeric ASCII characters, and ASCII letters are lowercased.
    A template matches where its required words appear exactly and consecutively.
    Matches may overlap and are ordered by ``first_word`` (0-based). The score is the
    highest confidence of any match, or 0 if there are none.

    Null or empty text has no matches. Null ids and duplicate rows are preserved.
    """
    scan = partial(
        _scan_texts,
        automaton=TokenAutomaton([template.markup for template in templates]),
        labels=pa.array([template.label for template in templates], pa.string()),
        confidences=pa.array(
            [template.confidence for template in templates], pa.float64()
        ),
    )
    matches = F.col("matches")
    score = F.coalesce(F.array_max(matches["confidence"]), F.lit(0.0))
    scanned_docs = map_texts(docs, scan, _SCAN_RESULT_SCHEMA, passthrough_columns)
    return scanned_docs.withColumns(
        {"labels": distinct_labels(matches), "score": score}
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels from an array of matches."""
    return F.array_sort(F.array_distinct(matches["label"]))


def _scan_texts(
    texts: pa.Array, automaton: TokenAutomaton, labels: pa.Array, confidences: pa.Array
):
    words = Words.split(texts, LOWER_ALPHANUMERIC)
    starts, template_ids, lengths = automaton.matches(words)
    text_indices = words.text_of(starts)
    return words.counts, build_struct_lists(
        text_indices,
        len(texts),
        first_word=starts - words.offsets[text_indices],
        n_words=lengths,
        label=labels.take(template_ids),
        confidence=confidences.take(template_ids),
    )
