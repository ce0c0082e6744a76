"""Find substrings shared by multiple token streams using a generalized suffix array."""

import numpy as np

from dailylake.llm.arrays import (
    offsets_to_segment_ids,
    run_offsets,
    sliding_window_extrema,
)


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its intervals of suffixes that share a ``depth``-symbol prefix.

    Symbols must be non-negative. Prefix doubling (Manber and Myers, 1993) stops at ``depth``, as
    further sorting would not change the intervals. Intervals are returned as offsets into the array.
    """
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        suffixes = np.argsort(keys)
        interval_offsets = run_offsets(keys[suffixes])
        prefix_length += step
        if prefix_length >= depth:
            return suffixes, interval_offsets
        ranks[suffixes] = offsets_to_segment_ids(interval_offsets) + 1


def count_sharing_streams(
    symbols: np.ndarray,
    offsets: np.ndarray,
    min_length: int,
    global_counts: np.ndarray | None = None,
) -> np.ndarray:
    """Return, per symbol, the maximum number of streams sharing a substring that covers it.

    Substrings must have at least ``min_length`` symbols. Longer shared substrings consist of
    shared ones of exactly that length, so only those need counting.
    If the streams are a subset of a larger set, ``global_counts`` gives that set's count for the
    substring starting at each symbol, or 0 if it occurs only in these streams.
    """
    n_streams = len(offsets) - 1
    # Append a unique sentinel to each stream so that matches cannot cross stream boundaries.
    text = np.insert(
        symbols.astype(np.int64) + n_streams, offsets[1:], np.arange(n_streams)
    )
    stream_ids = offsets_to_segment_ids(offsets + np.arange(len(offsets)))
    suffixes, interval_offsets = build_suffix_array(text, min_length)

    interval_ids = offsets_to_segment_ids(interval_offsets)
    pairs = np.sort(interval_ids * n_streams + stream_ids[suffixes])
    streams_per_interval = np.bincount(
        pairs[run_offsets(pairs)[:-1]] // max(n_streams, 1)
    )
    counts_by_start = np.ones(min_length - 1 + len(text), np.int64)
    counts_by_start[min_length - 1 + suffixes] = streams_per_interval[interval_ids]
    if global_counts is not None:
        totals = np.insert(global_counts, offsets[1:], 0)
        np.copyto(counts_by_start[min_length - 1 :], totals, where=totals > 0)
    return sliding_window_extrema(np.maximum, counts_by_start, min_length)[
        text >= n_streams
    ]
