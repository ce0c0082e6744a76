"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
from functools import partial
from itertools import combinations

import pytest
import xxhash

from dailylake.llm import simhash
from dailylake.operators.components import component_labels
from dailylake.schemas import BIGINT, build_schema
from dailylake.session import create_small_dataframe
from tests.comparing import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


@pytest.mark.parametrize("max_task_edges", [500_000, 20])
def test_groups_transitive_near_duplicates_and_edge_case_texts(
    spark, monkeypatch, max_task_edges
):
    label_components = partial(component_labels, max_task_edges=max_task_edges)
    monkeypatch.setattr(simhash, "component_labels", label_components)
    words = generate_text(1, 300).split()
    rows = make_edge_case_rows()
    for doc_id in random.Random(1).sample(range(100), 40):
        words[3 * doc_id] = "Changed"
        rows.append((doc_id, " ".join(words)))
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= 3
    ]
    groups = label_connected_components(fingerprints, edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[group_id]) > 3
        for doc_id, group_id in groups.items()
    )
    result_df = simhash.near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_rows(
        result_df,
        [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in fingerprints],
    )


@pytest.mark.parametrize("max_distance", range(5))
def test_edges_are_within_max_distance_and_connect_all_near_duplicates(
    spark, max_distance
):
    rng, fingerprints = random.Random(max_distance), set()
    for center in [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints |= {
            to_signed_int64(center),
            to_signed_int64(center ^ sum(1 << bit for bit in flipped_bits)),
        }
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], build_schema(fingerprint=BIGINT)
    )
    edges = simhash.find_near_duplicate_edges(fingerprints_df, max_distance).collect()
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert label_connected_components(
        fingerprints, edges
    ) == label_connected_components(fingerprints, expected_pairs)


def test_multi_pass_edges_match_single_shuffle(spark, monkeypatch):
    rng = random.Random(0)
    centers = [rng.getrandbits(64) for _ in range(20)]
    fingerprints = {
        to_signed_int64(center ^ rng.getrandbits(7) << 29)
        for center in centers
        for _ in range(9)
    }
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], build_schema(fingerprint=BIGINT)
    )
    single_pass_df = simhash.find_near_duplicate_edges(fingerprints_df)
    monkeypatch.setattr(simhash, "_VARIANTS_PER_TASK", 3000)
    multi_pass_df = simhash.find_near_duplicate_edges(fingerprints_df)
    assert len(multi_pass_df.inputFiles()) > len(single_pass_df.inputFiles())
    assert sorted(multi_pass_df.collect()) == sorted(single_pass_df.collect()) != []


def test_mask_pairs_cover_all_three_bit_flips():
    left_masks, right_masks = simhash.flip_masks(3)
    combined_masks = {left ^ right for left in left_masks for right in right_masks}
    assert all(
        sum(1 << bit for bit in bits) in combined_masks
        for bits in combinations(range(64), 3)
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    duplicate_text, unique_text, null_id_text = (
        generate_text(seed, 50) for seed in range(3)
    )
    rows = [(doc_id, duplicate_text) for doc_id in [None, 3, 3, *range(4, 3000)]]
    rows += [
        (3, unique_text),
        (None, null_id_text),
        (None, null_id_text),
        (-2, None),
        (-1, " "),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [(3, duplicate_text), (3, unique_text), (None, null_id_text), (-2, None)]
    assert_rows(
        simhash.drop_near_duplicates(docs_df),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected],
    )
