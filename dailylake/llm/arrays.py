"""Vectorized NumPy helpers for many short sequences (segments) stored in one flat array.

``offsets`` always has one more entry than there are segments: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# An odd number near 2**64 divided by the golden ratio, and the SplitMix64 multipliers.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), values[:0].sum().dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def interval_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any interval ``[start, end)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64; distinct inputs never collide."""
    hashes = values.astype(np.uint64) + np.uint64(_BASE)
    for shift, multiplier in zip((30, 27), _MIXERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    return hashes ^ (hashes >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the rolling hash of each window of ``size`` hashes, in time independent of ``size``."""
    powers = np.cumprod(np.full(len(hashes), _BASE, np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    window_sums = prefix_sums[size:] - prefix_sums[:-size]
    return window_sums * np.cumprod(
        np.full(len(window_sums), pow(_BASE, -1, 2**64), np.uint64)
    )


def sliding_window_extrema(
    ufunc: np.ufunc, values: np.ndarray, size: int
) -> np.ndarray:
    """Reduce each sliding window of ``size`` values with ``np.minimum`` or ``np.maximum``."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = ufunc(values[:-step], values[step:])
        width += step
    return values


def find_duplicate_windows(
    symbols: np.ndarray, starts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of duplicate windows, grouped by content, and the group offsets.

    Windows are grouped by sorting on their hashes, then verified symbol by symbol. On a hash
    collision they are re-sorted by their symbols, so the groups are exact.
    """
    hashes = rolling_hashes(mix(symbols), size)[starts]
    order = np.argsort(hashes)
    starts, group_offsets = _drop_singleton_groups(
        starts[order], run_offsets(hashes[order])
    )
    first_starts = np.repeat(starts[group_offsets[:-1]], np.diff(group_offsets))
    if all(
        np.array_equal(symbols[i:][starts], symbols[i:][first_starts])
        for i in range(size)
    ):
        return starts, group_offsets
    columns = [symbols[starts + i] for i in range(size)]
    order = np.lexsort(columns)
    return _drop_singleton_groups(
        starts[order], run_offsets(*(column[order] for column in columns))
    )


def build_struct_lists(
    parent_indices: np.ndarray, n_lists: int, **fields
) -> pa.ListArray:
    """Build ``n_lists`` lists of structs from flat field arrays sorted by parent list index."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def _drop_singleton_groups(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(offsets)
    repeated = counts > 1
    return values[
        concat_ranges(offsets[:-1][repeated], counts[repeated])
    ], counts_to_offsets(counts[repeated])
