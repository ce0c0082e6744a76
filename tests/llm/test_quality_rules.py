"""Tests for quality rule evaluation, policies and ablations on synthetic and labeled texts."""

import pytest

from dailylake.llm import quality_rules as rules
from dailylake.llm.tables import read_table
from tests.comparing import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

CLEAN_TEXT = generate_text(0, 40)
# Maps each rule to a synthetic text that fails only that rule.
FAILING_TEXT_BY_RULE = {
    "few_words": generate_text(1, 9),
    "repeated_phrases": f"{generate_text(2, 5)} {generate_text(3, 39)} {generate_text(2, 5)}",
    "symbols": f"{generate_text(4, 19)}#|",
    "repeated_lines": "\n".join(
        f"{generate_text(n, 9)}\nagain\nagain\nagain" for n in range(3)
    ),
    "short_words": " ".join("abcdefghijkl"),
    "long_words": " ".join(letter * 21 for letter in "abcdefghij"),
    "few_letters": " ".join(map(str, range(100, 120))),
    "shouting": generate_text(5, 20).upper(),
    "dominant_word": " buy ".join(generate_text(6, 12).split()),
    "bullet_list": "\n".join(f" - {generate_text(n, 5)}" for n in range(3)),
    "cut_off_lines": "\n".join(f"{generate_text(n, 5)}… " for n in range(3)),
}


def failed(failure_bits):
    return [name for bit, name in enumerate(rules.RULES) if failure_bits >> bit & 1]


def test_each_rule_sets_a_distinct_failure_bit(spark):
    text_at_threshold = (
        f"{generate_text(2, 5)} {generate_text(3, 40)} {generate_text(2, 5)}"
    )
    texts = [
        *FAILING_TEXT_BY_RULE.values(),
        None,
        "",
        CLEAN_TEXT,
        text_at_threshold,
        generate_text(7, 200_000),
    ]
    rule_results = sorted(
        rules.evaluate_rules(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    expected = [
        *([name] for name in rules.RULES),
        ["few_words"],
        ["few_words"],
        [],
        [],
        [],
    ]
    assert [failed(row.failure_bits) for row in rule_results] == expected


def test_policies_and_ablations_need_only_stored_rule_results(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        FAILING_TEXT_BY_RULE["symbols"],
        FAILING_TEXT_BY_RULE["symbols"].upper(),
        FAILING_TEXT_BY_RULE["bullet_list"],
    ]
    rules.evaluate_rules(
        make_documents_df(spark, list(enumerate(texts)))
    ).write.parquet(str(tmp_path / "ledger"))
    rule_results_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert_rows(
        rules.rule_ablation_report(rule_results_df).filter("n_failing > 0"),
        [("symbols", True, 2, 1, 19), ("shouting", True, 1, 0, 0)]
        + [("bullet_list", False, 1, 1, 18)],
    )
    assert_rows(
        rules.compare_policies(rule_results_df, rules.BASE_POLICY, rules.PROSE_POLICY),
        [(True, True, 1, 40), (True, False, 3, 56)],
    )


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="unknown rules: tone"):
        rules.Policy("v3", ("few_words", "tone"))


def test_filter_leaves_passing_rows_unchanged(spark):
    passing_rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, CLEAN_TEXT),
        (4, FAILING_TEXT_BY_RULE["bullet_list"]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*passing_rows, (2, None), (3, FAILING_TEXT_BY_RULE["shouting"])]
        )
    )
    assert_rows(
        rules.filter_by_policy(docs_df),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in passing_rows],
    )


def test_current_policy_agrees_with_sample_labels(spark, sample_dir):
    rule_results_df = rules.evaluate_rules(read_table(spark, sample_dir, "documents"))
    labeled_df = rule_results_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).filter("n_words >= 10")
    decisions = labeled_df.select(rules.CURRENT_POLICY.keeps(), "quality").collect()
    assert sum(passed == bool(quality) for passed, quality in decisions) > 0.92 * len(
        decisions
    )
