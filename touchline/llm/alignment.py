"""Sequence alignment using a banded, bit-parallel longest common subsequence (LCS) algorithm."""

import math
from collections import defaultdict

import numpy as np

_ROW_BATCH_SIZE = 512
_INITIAL_BAND_WIDTH = 32


def banded_lcs_length(left: np.ndarray, right: np.ndarray, band_width: int) -> int:
    """Return a lower bound on the LCS length, which is exact if the LCS skips at most
    ``band_width`` items of the shorter sequence.

    Each row of the alignment matrix is updated with one addition (Hyyrö, 2004); its zero bits mark
    where the length increases. Only the columns near the diagonal are kept in memory.
    """
    rows, columns = sorted((left, right), key=len)
    upper_band_width = len(columns) - len(rows) + band_width
    delta_bits = window_start = lcs_length = 0
    for row_start in range(0, len(rows), _ROW_BATCH_SIZE):
        chunk = rows[row_start : row_start + _ROW_BATCH_SIZE]
        shift = max(0, row_start - band_width) - window_start
        lcs_length += (delta_bits & ((1 << shift) - 1)).bit_count()
        window_start += shift
        window = columns[window_start : row_start + len(chunk) + upper_band_width]
        match_positions = np.flatnonzero(np.isin(window, chunk))
        match_masks: dict[int, int] = defaultdict(int)
        for position, item in zip(
            match_positions.tolist(), window[match_positions].tolist()
        ):
            match_masks[item] |= 1 << position
        window_mask = (1 << len(window)) - 1
        row_bits = window_mask ^ (delta_bits >> shift)
        for item in chunk.tolist():
            match_bits = row_bits & match_masks[item]
            row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & window_mask
        delta_bits = window_mask ^ row_bits
    return lcs_length + delta_bits.bit_count()


def meets_lcs_similarity(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether the LCS length is at least ``threshold`` times the longer sequence's length.

    The band starts narrow and grows only to the maximum width a qualifying alignment could need.
    """
    min_matches = math.ceil(threshold * max(len(left), len(right)) - 1e-9)
    max_band_width = min(len(left), len(right)) - min_matches
    band_width = min(_INITIAL_BAND_WIDTH, max_band_width)
    while band_width >= 0:
        if banded_lcs_length(left, right, band_width) >= min_matches:
            return True
        band_width = (
            min(4 * band_width, max_band_width) if band_width < max_band_width else -1
        )
    return False
