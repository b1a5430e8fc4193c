"""Suffix, longest-common-prefix (LCP) and longest-previous-factor (LPF) arrays for one bucket."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

COMPARISON_BATCH_SIZE = 2**12


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the suffix array, as indices into
    ``starts``, and the LCP array: each sorted suffix's common prefix length with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    lcp = np.zeros(len(suffix_array), dtype=np.int32)
    for start in range(1, len(suffix_array), COMPARISON_BATCH_SIZE):
        batch = prefixes[suffix_array[start - 1 : start + COMPARISON_BATCH_SIZE]]
        differs = batch[1:] != batch[:-1]
        diff_pos = differs.argmax(axis=1)
        lcp[start : start + len(diff_pos)] = np.where(
            differs[np.arange(len(diff_pos)), diff_pos], diff_pos, depth
        )
    return suffix_array, lcp


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source index of each suffix's longest match with an earlier suffix.

    The longest earlier match is at the previous or next smaller value in the suffix array
    (Crochemore and Ilie, 2008). The source index is undefined where the length is 0.
    """
    prev_pos, prev_lcp = _previous_smaller(suffix_array, lcp)
    next_pos, next_lcp = _previous_smaller(suffix_array[::-1], np.roll(lcp, -1)[::-1])
    next_pos = next_pos[::-1]
    next_lcp = next_lcp[::-1]
    lengths = np.empty_like(lcp)
    sources = np.empty_like(suffix_array)
    lengths[suffix_array] = np.maximum(prev_lcp, next_lcp)
    sources[suffix_array] = np.where(prev_lcp >= next_lcp, prev_pos, next_pos)
    return lengths, sources


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's previous smaller position and their LCP length, using pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
        active = active[lengths[active] > 0]
    return positions[pointers], lengths
