"""Identify the language of each document, and of each span in multilingual documents.

The model counts hashed character n-grams per language over all labelled texts. A word can only be
assigned to a language that uses its script, and gets a naive Bayes score for each such language.
Viterbi decoding then picks the best language sequence for a text, with a penalty for each switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dailylake.filesystem import MIB
from dailylake.llm.arrays import (
    mix,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    build_struct_lists,
)
from dailylake.llm.documents import split_batches, map_texts, text_of
from dailylake.llm.words import (
    LOWER_LETTERS,
    SPACE,
    Words,
    byte_to_char_offsets,
    normalize_texts,
    concat_utf8,
    span_hashes,
    word_bounds,
)
from dailylake.schemas import BIGINT, DOUBLE, INT, STRING, build_schema

UNDETERMINED = "und"
# The model stores one row of counts per language; this limit caps its size at 64 MiB.
MAX_LANGUAGES = 256

# The main Unicode blocks of each script, as inclusive ranges. All others count as one script.
_SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_N_SCRIPTS = len(_SCRIPT_RANGES) + 1
_N_SLOTS = 1 << 16
# Slot layout per language: hashed n-gram counts, followed by word counts per script.
_NGRAM_COUNTS_SCHEMA = build_schema(lang=STRING, slot=INT, count=BIGINT)
_SPANS_TYPE = ArrayType(build_schema(lang=STRING, start=BIGINT, end=BIGINT))

_MIN_SCRIPT_SHARE = 0.02
_UNSEEN_SHARE = 0.01
# A word's n-grams overlap, so their log-likelihoods overstate the evidence by about this factor.
_OVERLAP = 3.0
# Cap on how much a single word can lower the score of a language that uses its script.
_MAX_WORD_EVIDENCE = 6.0
_SCORE_BYTES_PER_CHUNK = 12 * MIB


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities and script usage per language, most frequent language first."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model on the full ``text`` of every row that has a ``lang`` and at least one letter.

    Duplicate rows are counted each time they occur. If no row qualifies, the model is empty.
    """
    texts = labelled_docs.select(
        text_of().alias("text"), F.col("lang").cast("string")
    ).dropna()
    if texts.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    slot_counts = (
        texts.mapInArrow(_count_ngrams, _NGRAM_COUNTS_SCHEMA)
        .groupBy("lang", "slot")
        .agg(F.sum("count"))
    )
    langs, slots, totals = (
        column.combine_chunks() for column in slot_counts.toArrow().columns
    )
    lang_names = pc.unique(langs).sort()
    counts = np.zeros((len(lang_names), _N_SLOTS + _N_SCRIPTS), np.float32)
    counts[pc.index_in(langs, lang_names).to_numpy(), slots.to_numpy()] = (
        totals.to_numpy()
    )

    order = np.argsort(-counts[:, _N_SLOTS:].sum(axis=1), kind="stable")
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[order], [_N_SLOTS])
    )
    smoothed = (1 - _UNSEEN_SHARE) * ngram_freqs + _UNSEEN_SHARE / _N_SLOTS
    languages = lang_names.take(order).to_pylist()
    return LanguageModel(languages, np.log(smoothed), script_freqs >= _MIN_SCRIPT_SHARE)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and language ``spans``.

    A span assigns a ``lang`` to the characters from ``start`` (0-based) to ``end`` (exclusive).
    ``lang_pred`` is the language whose spans cover the most letters, and the score is its share of
    the letters, with each span weighted by its confidence. Ties resolve to the most frequent
    training language. So does text in a script that no language uses, with a score of 0.

    Null text, text without letters, and any text scored by an empty model are labelled
    ``und`` with a score of 0. Null ids and duplicate rows are preserved.
    """
    if not model.languages:
        default_columns = F.lit(UNDETERMINED), F.lit(0.0), F.array().cast(_SPANS_TYPE)
        return docs.select("doc_id", *default_columns).toDF(
            "doc_id", "lang_pred", "score", "spans"
        )
    predict = partial(_label, model=model, penalty=switch_penalty)
    output_schema = build_schema(lang_pred=STRING, score=DOUBLE, spans=_SPANS_TYPE)
    chunk_bytes = _SCORE_BYTES_PER_CHUNK // max(len(model.languages), 4)
    return map_texts(docs, predict, output_schema, chunk_bytes=chunk_bytes)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the highest-scoring path for each text, as one state (row) per column of ``scores``.

    Each state change within a text costs ``penalty``. All texts are decoded as one batch, sorted
    by descending length so that the texts still active at any step form a prefix of the batch.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = counts_to_offsets(n_active)
    step_order = offsets[longest_first][
        concat_ranges(0, n_active)
    ] + offsets_to_segment_ids(step_offsets)
    steps = list(zip(step_offsets[:-1].tolist(), n_active.tolist()))

    # Forward pass: store the best path score into each state, relative to the column's maximum.
    path_scores = scores.take(step_order, axis=1)
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, size in steps:
        step_scores = path_scores[:, start : start + size]
        step_scores += prev_scores[:, :size]
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores = np.maximum(step_scores, -penalty)

    best_states = path_scores.argmax(axis=0)
    keeps_state = path_scores >= -penalty
    keeps_state[:, np.isin(step_order, offsets[1:] - 1, kind="table")] = False
    states = np.zeros(len(lengths), np.intp)
    columns = np.arange(len(step_order))
    for start, size in reversed(steps):
        step_states = best_states[start : start + size]
        next_states = states[:size]
        np.copyto(
            step_states,
            next_states,
            where=keeps_state[next_states, columns[start : start + size]],
        )
        next_states[:] = step_states
    path = np.empty_like(best_states)
    path[step_order] = best_states
    return path


@dataclass(frozen=True)
class _Spellings:
    """Features of each distinct word in a chunk: n-gram hash slots, script and letter count."""

    slots: np.ndarray
    offsets: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "_Spellings":
        """Hash the trigram centred on each character, and the whole word at its trailing space."""
        data, bounds = concat_utf8(vocabulary)
        code_points = np.frombuffer(
            f" {data.decode()} ".encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        hashes = mix(code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:])
        ends = np.flatnonzero(code_points[1:-1] == SPACE)
        hashes[ends] = span_hashes(data, bounds[:-1], np.diff(bounds))
        offsets = np.append(0, ends + 1)

        first_chars = code_points[offsets[:-1] + 1]
        scripts = np.zeros(len(vocabulary), np.intp)
        for script_id, blocks in enumerate(_SCRIPT_RANGES.values(), 1):
            for low, high in blocks:
                scripts[(first_chars >= low) & (first_chars <= high)] = script_id
        has_letter = np.asarray(pc.match_substring_regex(vocabulary, r"\pL"))
        slots = (hashes >> np.uint64(32)).astype(np.intp) % _N_SLOTS
        return cls(slots, offsets, scripts, (np.diff(offsets) - 1) * has_letter)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_N_SLOTS + _N_SCRIPTS))
    for chunk in split_batches(batches, 4 * MIB):
        for lang in pc.unique(chunk["lang"]).to_pylist():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
            word_ids, vocabulary = Words.split(
                normalize_texts(texts), LOWER_LETTERS
            ).numbered()
            features = _Spellings.of(vocabulary)
            word_counts = np.bincount(word_ids) * (features.letters > 0)
            ngram_counts = np.repeat(word_counts, np.diff(features.offsets))
            totals[lang][:_N_SLOTS] += np.bincount(
                features.slots, ngram_counts, _N_SLOTS
            )
            totals[lang][_N_SLOTS:] += np.bincount(
                features.scripts, word_counts, _N_SCRIPTS
            )
    for lang, counts in totals.items():
        slots = np.flatnonzero(counts).astype(np.int32)
        columns = [pa.repeat(lang, len(slots)), slots, counts[slots].astype(np.int64)]
        yield pa.record_batch(columns, _NGRAM_COUNTS_SCHEMA.names)


def _score_words(
    features: _Spellings, model: LanguageModel, penalty: float
) -> np.ndarray:
    """Return log-likelihoods per language and distinct word, relative to its best language."""
    candidates = model.uses_script[:, features.scripts] & (features.letters > 0)
    scores = np.zeros(candidates.shape, np.float32)
    for lang_id in np.flatnonzero(candidates.any(axis=1)):
        ngram_log_probs = model.log_probabilities[lang_id][features.slots]
        scores[lang_id] = segment_sums(ngram_log_probs, features.offsets) / _OVERLAP
    has_candidate = candidates.any(axis=0)
    scores -= np.where(
        has_candidate, np.where(candidates, scores, -np.inf).max(axis=0), 0
    )
    # A script mismatch costs more than switching away and back, so no best path contains one.
    mismatch_scores = has_candidate * np.float32(-2 * penalty - _MAX_WORD_EVIDENCE)
    return np.where(
        candidates, np.maximum(scores, -_MAX_WORD_EVIDENCE), mismatch_scores
    )


def _label(texts: pa.Array, model: LanguageModel, penalty: float) -> tuple:
    normalized = normalize_texts(texts)
    words = Words.split(normalized, LOWER_LETTERS)
    word_ids, vocabulary = words.numbered()
    features = _Spellings.of(vocabulary)
    scores = _score_words(features, model, penalty).take(word_ids, axis=1)
    path = viterbi_decode(scores, words.offsets, penalty)

    span_offsets = run_offsets(path, offsets_to_segment_ids(words.offsets))
    text_indices = words.text_of(span_offsets[:-1])
    lang_ids = path[span_offsets[:-1]]
    span_scores = np.array(
        [segment_sums(row, span_offsets) for row in scores], np.float64
    )
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    confidence = likelihoods[lang_ids, np.arange(len(lang_ids))] / likelihoods.sum(
        axis=0
    )
    is_known_script = model.uses_script.any(axis=0)[features.scripts]
    n_known_letters = segment_sums(
        (features.letters * is_known_script)[word_ids], span_offsets
    )

    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(
        letter_counts,
        (text_indices, lang_ids),
        segment_sums(features.letters[word_ids], span_offsets),
    )
    np.add.at(weighted_counts, (text_indices, lang_ids), n_known_letters * confidence)
    best_lang_ids = letter_counts.argmax(axis=1)
    n_letters = letter_counts.sum(axis=1)
    lang_names = pa.array([*model.languages, UNDETERMINED])

    starts, ends = _char_bounds(normalized, span_offsets, text_indices)
    has_letters = n_letters[text_indices] > 0
    span_fields = {
        "lang": lang_names.take(lang_ids[has_letters]),
        "start": starts[has_letters],
        "end": ends[has_letters],
    }
    return (
        lang_names.take(np.where(n_letters > 0, best_lang_ids, len(model.languages))),
        weighted_counts[np.arange(len(texts)), best_lang_ids]
        / np.maximum(n_letters, 1),
        build_struct_lists(text_indices[has_letters], len(texts), **span_fields),
    )


def _char_bounds(
    texts: pa.Array, span_offsets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the start and end character offsets of each word span within its text."""
    data, bounds = concat_utf8(texts)
    starts, ends = word_bounds(np.frombuffer(data.translate(LOWER_LETTERS), np.uint8))
    char_offsets = byte_to_char_offsets(data)
    return (
        char_offsets[np.array([starts[span_offsets[:-1]], ends[span_offsets[1:] - 1]])]
        - char_offsets[bounds[text_indices]]
    )
