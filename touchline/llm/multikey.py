"""Multikey quicksort (Bentley and Sedgewick, 1997) of byte strings, vectorized per level."""

import numpy as np


def uint64_view(data: np.ndarray, byte_order: str = ">") -> np.ndarray:
    """Return a uint64 view of the eight-byte window at each offset of contiguous ``data``."""
    return np.ndarray((max(data.size - 7, 0),), f"{byte_order}u8", data, strides=(1,))


def sort_ranks(
    data: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Rank each string ``data[start : start + length]`` by how many strings sort before it.

    Equal strings get equal ranks. If given, ``groups`` must be ascending and is the primary sort
    key. Each range is partitioned three ways on an eight-byte pivot, and only the equal partition
    advances to the next eight bytes, so a common prefix is read once. Ranges are identified by
    rank; the strings are never moved.
    """
    count, windows = len(starts), uint64_view(data)
    ranks = (
        np.zeros(count, np.int64) if groups is None else np.searchsorted(groups, groups)
    )
    # The last string of a range becomes its pivot, so a shuffled order gives random pivots.
    string_ids = np.random.default_rng(0).permutation(count)
    rank = ranks[string_ids]
    offset = starts[string_ids]
    key = windows[offset].astype(np.uint64)
    pivots = np.empty(count, np.uint64)
    while len(string_ids):
        pivots[rank] = key
        pivot = pivots[rank]
        is_less, is_greater = key < pivot, key > pivot
        equal_idx = np.flatnonzero(key == pivot)
        less_counts = np.bincount(rank, is_less).astype(np.int64)
        equal_counts = np.bincount(rank[equal_idx])
        last_offset = starts[string_ids[equal_idx]] + length - 8
        is_finished = (equal_counts[rank[equal_idx]] == 1) | (
            offset[equal_idx] == last_offset
        )
        rank = rank + less_counts[rank] * ~is_less + equal_counts[rank] * is_greater

        offset[equal_idx] = np.minimum(offset[equal_idx] + 8, last_offset)
        key[equal_idx] = windows[offset[equal_idx]]
        finished_idx = equal_idx[is_finished]
        ranks[string_ids[finished_idx]] = rank[finished_idx]
        # Finished strings keep their ranks, so defer compaction until it is worth the cost.
        if 8 * len(finished_idx) >= len(string_ids):
            active = np.ones(len(string_ids), bool)
            active[finished_idx] = False
            active = np.flatnonzero(active)
            string_ids = string_ids[active]
            rank = rank[active]
            offset = offset[active]
            key = key[active]
    return ranks
