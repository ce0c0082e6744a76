"""Tests of benchmark item search against brute-force edit distances. All items are synthetic."""

import random

import pyarrow as pa
import pytest

from dailylake.llm.decontamination import (
    SearchConfig,
    contamination_report,
    drop_contaminated,
)
from dailylake.llm.edit_search import PassageIndex, RandomWalks
from dailylake.llm.queries import benchmark_contamination
from dailylake.llm.words import Words
from tests.comparing import assert_rows, fetch_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def min_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(prev_row[j] + (item_word != word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["other"], ["extra", words[pos]]])
    return words


def make_items_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(("share", "target"), [(0.15, 0.95), (0.25, 0.9)])
def test_reaches_target_recall_without_false_positives(share, target):
    rng = random.Random(0)
    vocabulary = generate_text(0, 300).split()
    items = [rng.choices(vocabulary, k=rng.randint(8, 64)) for _ in range(60)]
    max_edits = [int(share * len(item)) for item in items]
    cases = [(n % 60, max_edits[n % 60] + (n >= 300) * 4) for n in range(360)]
    texts = [
        rng.choices(vocabulary, k=rng.choice([0, 9]))
        + apply_random_edits(items[item_id], n_edits, rng)
        + rng.choices(vocabulary, k=rng.choice([0, 9]))
        for item_id, n_edits in cases
    ]
    item_words, text_words = (
        Words.split(pa.array(map(" ".join, docs))) for docs in (items, texts)
    )
    index = PassageIndex(item_words, RandomWalks.for_recall(target, share), share)
    actual = {
        tuple(match.values())[:3] for match in index.search(text_words).to_pylist()
    }

    distances = [
        (n, n % 60, min_edit_distance(items[n % 60], text))
        for n, text in enumerate(texts)
    ]
    expected = {match for match in distances if match[2] <= max_edits[match[1]]}
    assert actual <= expected
    assert len(actual) >= target * len(expected) >= 250


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_matching_ignores_case_and_punctuation(spark, block_bytes):
    short = generate_text(1, 5)
    medium = generate_text(2, 30)
    long = generate_text(3, 200)
    items = [(1, short), (2, medium), (2, medium), (None, long), (4, "one"), (5, None)]
    halves = medium.split()[:15], medium.split()[15:]
    rows = [
        (1, short),
        (
            2,
            f"{generate_text(4, 50_000)} “{medium.upper().replace(' ', ', ')}”\n{short}.",
        ),
        (3, " ".join(long.split()[45:105])),
        (None, " ".join([*halves[0], "inserted", *halves[1]])),
        *[(5, " ".join(halves[0]))] * 2,
        (6, " ".join(halves[1])),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows + make_edge_case_rows())
    )
    report = contamination_report(
        docs, make_items_df(spark, items), SearchConfig(block_bytes=block_bytes)
    )
    actual = [(*row[:2], list(map(tuple, row.matches))) for row in report.collect()]
    assert_rows(
        actual,
        [
            (1, True, [(0, 1, 5)]),
            (2, True, [(0, 1, 50_035), (0, 2, 50_030)]),
            (3, True, [(0, None, 55)]),
            (None, True, [(1, 2, 31)]),
            *((doc_id, False, []) for doc_id in [5, 6, *dict(make_edge_case_rows())]),
        ],
    )


def test_plan_contains_one_index_regardless_of_block_count(spark, capsys):
    rows = [(n, generate_text(n, 20)) for n in range(12)]
    config = SearchConfig(block_bytes=600)
    report = contamination_report(
        make_documents_df(spark, rows), make_items_df(spark, rows), config
    )
    report.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert_rows(report.select("doc_id", "matches.item_id"), [(n, [n]) for n, _ in rows])


def test_finds_item_in_cjk_text_without_spaces(spark):
    item = "山川田木林森花草石竹"
    docs = make_documents_df(
        spark, [(1, f"日月{item.replace('林', '火')}水金"), (2, item[:6])]
    )
    report = contamination_report(docs, make_items_df(spark, [(7, item)]))
    assert_rows(report.select("doc_id", "matches.edits"), [(1, [1]), (2, [])])


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    item = generate_text(1, 20)
    clean_rows = [
        (1, None),
        (2, generate_text(2, 40)),
        (2, generate_text(2, 40)),
        (None, "short"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, (2, item), (None, item), (None, item)])
    )
    result = drop_contaminated(docs, make_items_df(spark, [(1, item)]))
    assert_rows(result, [(*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows])
    assert drop_contaminated(docs, make_items_df(spark, [])).count() == docs.count()


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    normalized_expr = r"' ' || trim(regexp_replace(lower(text), '[^\pL\d]+', ' ', 'g')) || ' ' AS plain"
    query = f"""
        SELECT DISTINCT doc_id
        FROM (SELECT doc_id, {normalized_expr} FROM documents) AS docs,
            (SELECT {normalized_expr} FROM benchmark) AS items
        WHERE contains(docs.plain, items.plain)"""
    flagged_df = (
        benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .select("doc_id")
    )
    assert_rows(flagged_df, fetch_rows(sample_dir, query))
