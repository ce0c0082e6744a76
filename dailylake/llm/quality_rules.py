"""Heuristic quality rules, with results stored in a ledger so that texts are read only once.

The ledger is a table of each document's metrics and a bitmask of its failed rules. A policy is a
set of rules, so applying another version or measuring a rule's impact only takes bitwise
operations on the ledger. The rules follow Rae et al., "Scaling language models" (2021), with
language-independent thresholds.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.llm.arrays import (
    interval_coverage_mask,
    find_duplicate_windows,
    offsets_to_segment_ids,
    segment_sums,
)
from dailylake.llm.documents import map_texts
from dailylake.llm.words import Words
from dailylake.schemas import BIGINT, build_schema

# Failure condition for each rule. Append only: a rule's position is its bit in stored ledgers.
RULES = {
    "few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "dominant_word": "n_top_word >= 10 AND 100 * n_top_word > 30 * n_words",
    "bullet_list": "n_lines >= 3 AND 100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "n_lines >= 3 AND 100 * n_ellipsis_lines > 30 * n_lines",
}
_RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}

METRICS_SCHEMA = build_schema(
    n_words=BIGINT,  # words delimited by ASCII whitespace
    word_chars=BIGINT,  # code points in words
    n_symbols=BIGINT,  # characters listed in _SYMBOLS
    n_dup_lines=BIGINT,  # non-blank lines that duplicate an earlier line
    n_repeat_words=BIGINT,  # words covered by an n-gram that repeats within the text
    n_letter_words=BIGINT,
    n_upper_words=BIGINT,
    n_top_word=BIGINT,  # occurrences of the most frequent word
    n_lines=BIGINT,  # non-blank lines
    n_bullet_lines=BIGINT,
    n_ellipsis_lines=BIGINT,
)
_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = bytes(byte in _SYMBOLS for byte in range(256))
_BULLETS = ("- ", "* ", "•")
_ELLIPSES = ("...", "…")
_PHRASE_WORDS = 5


@dataclass(frozen=True)
class Policy:
    """A named set of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := sorted(set(self.rules).difference(RULES)):
            raise ValueError(f"unknown rules: {', '.join(unknown)}")

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(
            sum(_RULE_BITS[name] for name in set(self.rules))
        )

    def keeps(self) -> Column:
        """Return a predicate for the ledger rows that pass this policy."""
        return self.failures() == 0


BASE_POLICY = Policy("v1", ("few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
        "dominant_word",
    ),
)
PROSE_POLICY = Policy(
    "v2-prose", (*CURRENT_POLICY.rules, "bullet_list", "cut_off_lines")
)


def evaluate_rules(
    docs: DataFrame, passthrough_cols: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return ``passthrough_cols``, the ``METRICS_SCHEMA`` columns and ``failure_bits`` per row.

    Save the result as a table to evaluate policies without rereading the texts. Rows are evaluated
    independently, so null ids and duplicate rows are preserved. A null or empty text has all-zero
    metrics and fails only ``few_words``.
    """
    bits = (F.expr(RULES[name]).cast("long") * bit for name, bit in _RULE_BITS.items())
    metrics = map_texts(docs, _compute_metrics, METRICS_SCHEMA, passthrough_cols)
    return metrics.withColumn("failure_bits", reduce(operator.add, bits))


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, unchanged."""
    return (
        evaluate_rules(docs, [F.struct("*").alias("row")])
        .filter(policy.keeps())
        .select("row.*")
    )


def rule_ablation_report(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Count each rule's failing documents, and the documents and words that it alone rejects.

    For a rule ``in_policy``, the latter would be recovered by removing it; for any other rule,
    they would be dropped by adding it. An empty ledger produces no rows.
    """
    rules = F.array(
        *(
            F.struct(
                F.lit(name).alias("rule"),
                F.lit(name in policy.rules).alias("in_policy"),
                F.lit(bit).cast("long").alias("bit"),
            )
            for name, bit in _RULE_BITS.items()
        )
    )
    fails_rule = F.col("failure_bits").bitwiseAND(F.col("bit")) != 0
    is_sole_failure = fails_rule & (
        policy.failures().bitwiseAND(F.bitwise_not("bit")) == 0
    )
    by_rule = (
        _aggregate_by_failure_bits(ledger)
        .select("*", F.inline(rules))
        .groupBy("rule", "in_policy")
    )
    return by_rule.agg(
        F.sum(fails_rule.cast("long") * F.col("n_docs")).alias("n_failing"),
        F.sum(is_sole_failure.cast("long") * F.col("n_docs")).alias("n_decided"),
        F.sum(is_sole_failure.cast("long") * F.col("n_words")).alias("words_decided"),
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words by their pass/fail outcome under the old and new policies."""
    outcomes = old_policy.keeps().alias("kept_before"), new_policy.keeps().alias(
        "kept_after"
    )
    totals = (F.sum(name).alias(name) for name in ("n_docs", "n_words"))
    return _aggregate_by_failure_bits(ledger).groupBy(*outcomes).agg(*totals)


def _aggregate_by_failure_bits(ledger: DataFrame) -> DataFrame:
    totals = F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    return ledger.groupBy("failure_bits").agg(*totals)


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    metrics = _compute_word_metrics(Words.split(texts)) | _compute_line_metrics(texts)
    return [metrics[name] for name in METRICS_SCHEMA.names]


def _compute_word_metrics(words: Words) -> dict[str, np.ndarray]:
    word_ids, vocabulary = words.numbered()

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(np.asarray(vocab_values)[word_ids], words.offsets)

    # Use a composite (text, word) key so that words never match across texts.
    word_keys = offsets_to_segment_ids(words.offsets) * len(vocabulary) + word_ids
    repeat_starts, _ = find_duplicate_windows(
        word_keys, words.window_starts(_PHRASE_WORDS), _PHRASE_WORDS
    )
    repeat_mask = interval_coverage_mask(
        repeat_starts, repeat_starts + _PHRASE_WORDS, len(words)
    )
    unique_keys, occurrences = np.unique(word_keys, return_counts=True)
    top_word_counts = np.zeros_like(words.counts)
    np.maximum.at(top_word_counts, unique_keys // max(len(vocabulary), 1), occurrences)
    is_symbol = np.frombuffer(words.data.translate(_IS_SYMBOL), bool)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": segment_sums(is_symbol, words.starts[words.offsets]),
        "n_repeat_words": segment_sums(repeat_mask, words.offsets),
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_top_word": top_word_counts,
    }


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    offsets = lines_per_text.offsets.to_numpy()
    trimmed = pc.ascii_trim_whitespace(lines)
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    line_keys = (
        offsets_to_segment_ids(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = has_word.copy()
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    flags = {
        "n_lines": has_word,
        "n_dup_lines": is_duplicate,
        "n_bullet_lines": np.any(
            [pc.starts_with(trimmed, prefix) for prefix in _BULLETS], axis=0
        ),
        "n_ellipsis_lines": np.any(
            [pc.ends_with(trimmed, suffix) for suffix in _ELLIPSES], axis=0
        ),
    }
    return {name: segment_sums(flag, offsets) for name, flag in flags.items()}
