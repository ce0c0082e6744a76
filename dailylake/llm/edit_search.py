"""Approximate matching of short word sequences in long texts by edit distance, within one task.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence:
each step emits the current word, and a random bit derived from the step and the word decides
whether to advance. Walks over similar sequences resynchronize after an edit, so their outputs
have a small Hamming distance. Sampling a few output positions gives a locality-sensitive hashing
(LSH) signature, as in Zhang and Zhang, "EmbedJoin" (2017).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dailylake.llm.arrays import (
    mix,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from dailylake.llm.words import Words

# Longer items are split evenly into passages, because the walks diverge after many edits.
MAX_PASSAGE_WORDS = 64

_SAMPLED_POSITIONS = 3
_REPETITION_CANDIDATES = (4, 8, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512)
_TRIALS = 400
# Number of walks, and of edit-distance tables, per vectorized batch.
_WALK_BATCH_SIZE = 1 << 16
_DP_TABLE_BATCH_SIZE = 1 << 11


class RandomWalks:
    """Independent CGK embeddings, each with its own sampled positions."""

    def __init__(self, repetitions: int):
        rng = np.random.default_rng(0)
        self.repetitions = repetitions
        self._coins = (
            rng.integers(2**63, size=(2 * MAX_PASSAGE_WORDS, repetitions)) * 2 + 1
        )
        # Stratify the sampled positions along the walk so that they rarely hit the same word.
        jitter = rng.random((_SAMPLED_POSITIONS, repetitions))
        self._places = (
            np.arange(_SAMPLED_POSITIONS)[:, None] + jitter
        ) / _SAMPLED_POSITIONS

    def signatures(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return one signature per window and repetition, padding each window from its limit on."""
        symbols = symbols.view(np.int64)
        n_steps = 2 * sizes.max(initial=0)
        positions = np.repeat(starts[:, None], self.repetitions, axis=1)
        walk_offsets = np.zeros((n_steps + 1, *positions.shape), np.uint8)
        for step in range(n_steps):
            advances = symbols.take(positions, mode="clip") * self._coins[step] < 0
            positions += advances
            np.add(walk_offsets[step], advances, out=walk_offsets[step + 1])

        signatures = mix(
            np.arange(self.repetitions) + self.repetitions * sizes[:, None]
        )
        for fractions in self._places:
            steps = (2 * sizes[:, None] * fractions).astype(np.intp)
            positions = (
                starts[:, None]
                + np.take_along_axis(walk_offsets, steps[None], axis=0)[0]
            )
            emitted = np.where(
                positions < limits[:, None], symbols.take(positions, mode="clip"), 0
            )
            signatures = mix(signatures ^ emitted.view(np.uint64))
        return signatures

    @classmethod
    def for_recall(cls, target: float, max_edit_share: float) -> "RandomWalks":
        """Return the walks with the fewest repetitions that reach ``target`` recall in simulation.

        Simulates the worst case: maximum-length passages with as many random edits as allowed.
        """
        rng = np.random.default_rng(1)
        size = MAX_PASSAGE_WORDS
        originals = np.arange(_TRIALS * size).reshape(_TRIALS, size)
        n_edits = allowed_edits(size, max_edit_share)
        edited = np.array(
            [_apply_random_edits(row, n_edits, rng) for row in originals.tolist()]
        )
        starts = originals[:, 0]
        sizes = np.full(_TRIALS, size)
        for walks in map(cls, _REPETITION_CANDIDATES):
            original_signatures, edited_signatures = (
                walks.signatures(mix(words.ravel()), starts, sizes, starts + size)
                for words in (originals, edited)
            )
            if (original_signatures == edited_signatures).any(axis=1).mean() >= target:
                return walks
        raise ValueError(
            f"a recall of {target} is out of reach with {max_edit_share:.0%} edits"
        )


class PassageIndex:
    """An LSH index over a bounded set of items, queried with item-sized windows of text."""

    def __init__(self, items: Words, walks: RandomWalks, max_edit_share: float):
        self._walks, self._share = walks, max_edit_share
        word_ids, self._vocabulary = items.numbered()
        self._symbols = mix(word_ids)

        n_passages = -(-items.counts // MAX_PASSAGE_WORDS)
        self._items = offsets_to_segment_ids(counts_to_offsets(n_passages))
        relative_starts = (
            concat_ranges(0, n_passages)
            * items.counts[self._items]
            // n_passages[self._items]
        )
        self._offsets = np.append(
            items.offsets[self._items] + relative_starts, len(items)
        )
        self._sizes = np.diff(self._offsets)

        # For each hashed word bigram, a bitmask of the passage sizes it occurs in.
        self._sizes_with_pair = np.zeros(8 << len(items).bit_length(), np.uint64)
        slots = self._pair_slots(self._symbols)[
            concat_ranges(self._offsets[:-1], self._sizes - 1)
        ]
        size_bits = np.uint64(1) << (self._sizes - 1).view(np.uint64)
        np.bitwise_or.at(
            self._sizes_with_pair, slots, np.repeat(size_bits, self._sizes - 1)
        )

        windows = self._offsets[:-1], self._sizes, self._offsets[1:]
        signatures = np.vstack(
            [batch for _, batch in self._signatures(self._symbols, *windows)]
        )
        order = np.argsort(signatures, axis=None)
        self._sorted_signatures = signatures.ravel()[order]
        self._signed_passages = (order // walks.repetitions).astype(np.int32)

    def search(self, words: Words) -> pa.Table:
        """Return ``edits`` and ``end_word`` for the best match of each ``item`` in each ``text``."""
        symbols = mix(words.places_in(self._vocabulary))
        starts, sizes = self._possible_windows(words, symbols)
        limits = np.minimum(starts + sizes, words.text_end(starts))
        match_batches = [np.zeros((4, 0), np.int64)]
        for batch_start, signatures in self._signatures(symbols, starts, sizes, limits):
            windows, passages = self._collisions(signatures)
            for offset in range(0, len(windows), _DP_TABLE_BATCH_SIZE):
                batch = slice(offset, offset + _DP_TABLE_BATCH_SIZE)
                window_starts = starts[batch_start + windows[batch]]
                match_batches.append(
                    self._verified(words, symbols, window_starts, passages[batch])
                )
        matches = np.unique(np.hstack(match_batches), axis=1)
        best_matches = matches[:, run_offsets(*matches[:2])[:-1]]
        return pa.table(list(best_matches), ["text", "item", "edits", "end_word"])

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        bigram_hashes = symbols[:-1] + (symbols[1:] >> np.uint64(32))
        return bigram_hashes.view(np.int64) & (len(self._sizes_with_pair) - 1)

    def _possible_windows(
        self, words: Words, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and sizes of the candidate windows that pass a bigram count filter.

        An edit changes at most two of a passage's bigrams, so a window can be pruned before
        embedding if too few of its bigrams occur in passages of its size. No matches are lost.
        """
        padding = np.zeros(MAX_PASSAGE_WORDS + 1, np.uint64)
        size_masks = np.append(
            self._sizes_with_pair[self._pair_slots(symbols)], padding
        )
        # Prefilter across all sizes: keep starts where some span has the required bigram hit rate.
        surplus = np.append(0, np.cumsum((size_masks != 0) - (1 - 2 * self._share)))
        suffix_max = np.maximum.accumulate(surplus[::-1])[::-1][self._sizes.min() - 1 :]
        max_gain = suffix_max[: len(symbols)] - surplus[: len(symbols)]
        starts = np.flatnonzero(max_gain > -2 * self._share - 0.01)

        positions = concat_ranges(*_merged(starts, MAX_PASSAGE_WORDS))
        masks = size_masks[positions]
        offsets = np.searchsorted(positions, starts)
        starts_by_size = {}
        bigrams_left = words.text_end(starts) - starts - 1
        for size in np.unique(self._sizes).tolist():
            cum_hits = counts_to_offsets(
                (masks >> np.uint64(size - 1)).view(np.int64) & 1
            )
            n_hits = (
                cum_hits[offsets + np.minimum(bigrams_left, size - 1)]
                - cum_hits[offsets]
            )
            starts_by_size[size] = starts[
                n_hits >= size - 1 - 2 * allowed_edits(size, self._share)
            ]
        sizes = np.repeat(list(starts_by_size), list(map(len, starts_by_size.values())))
        return np.concatenate(list(starts_by_size.values())), sizes

    def _signatures(self, symbols: np.ndarray, *windows: np.ndarray) -> Iterator[tuple]:
        batch_size = _WALK_BATCH_SIZE // self._walks.repetitions
        for batch_start in range(0, len(windows[0]), batch_size):
            batch = (
                column[batch_start : batch_start + batch_size] for column in windows
            )
            yield batch_start, self._walks.signatures(symbols, *batch)

    def _collisions(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, passage) pairs that share a signature."""
        queries = signatures.ravel()
        low = np.searchsorted(self._sorted_signatures, queries)
        hits = np.flatnonzero(self._sorted_signatures.take(low, mode="clip") == queries)
        counts = (
            np.searchsorted(self._sorted_signatures, queries[hits], "right") - low[hits]
        )
        windows = np.repeat(hits // self._walks.repetitions, counts)
        passages = self._signed_passages[concat_ranges(low[hits], counts)]
        return np.divmod(
            np.unique(windows * len(self._sizes) + passages), len(self._sizes)
        )

    def _verified(
        self,
        words: Words,
        symbols: np.ndarray,
        starts: np.ndarray,
        passages: np.ndarray,
    ) -> np.ndarray:
        """Return text, item, edits and end word for passages that match at or near their window."""
        text_idx = words.text_of(starts)
        sizes = self._sizes[passages]
        max_edits = allowed_edits(sizes, self._share)
        low = np.maximum(starts - 3 * max_edits, words.offsets[text_idx])
        high = np.minimum(starts + sizes + 3 * max_edits, words.text_end(starts))
        patterns = _rows(self._symbols, self._offsets[passages], sizes)
        edits, ends = find_closest_substrings(
            patterns, sizes, _rows(symbols, low, high - low)
        )
        matches = np.array(
            [
                text_idx,
                self._items[passages],
                edits,
                low + ends - words.offsets[text_idx],
            ]
        )
        return matches[:, edits <= max_edits]


def allowed_edits(sizes: np.ndarray | int, max_edit_share: float) -> np.ndarray:
    """Return the maximum number of word insertions, deletions and substitutions per passage."""
    return np.floor(sizes * max_edit_share + 1e-9).astype(np.int64)


def find_closest_substrings(
    patterns: np.ndarray, sizes: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and earliest end of the substring closest to each row's pattern."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int16)
    distances = np.zeros((len(texts), len(columns)), np.int16)
    final_distances = distances.copy()
    for prefix_len in range(1, patterns.shape[1] + 1):
        substitution_costs = distances[:, :-1] + (
            texts != patterns[:, prefix_len - 1, None]
        )
        distances += 1
        np.minimum(distances[:, 1:], substitution_costs, out=distances[:, 1:])
        distances = np.minimum.accumulate(distances - columns, axis=1) + columns
        final_distances[sizes == prefix_len] = distances[sizes == prefix_len]
    return final_distances.min(axis=1), final_distances.argmin(axis=1)


def _rows(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    columns = np.arange(sizes.max())
    windows = symbols.take(starts[:, None] + columns, mode="clip")
    return np.where(columns < sizes[:, None], windows, 0)


def _merged(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of sorted fixed-size windows, truncated to avoid overlap."""
    return starts, np.minimum(np.diff(starts, append=np.iinfo(np.int64).max), size)


def _apply_random_edits(
    words: list[int], n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random edits, then truncate or pad with random words to the original length."""
    size = len(words)
    random_words = iter(rng.integers(2**40, 2**41, 2 * len(words)).tolist())
    for pos in sorted(rng.choice(size, n_edits, replace=False).tolist(), reverse=True):
        replacements = [], [next(random_words)], [words[pos], -1 - words[pos]]
        words[pos : pos + 1] = replacements[rng.integers(len(replacements))]
    return [*words, *random_words][:size]
