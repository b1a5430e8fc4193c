"""Vectorized 64-bit sequence hashes that are deterministic across machines and runs."""

import numpy as np

# Odd multipliers with well-distributed bits: the golden ratio and a SplitMix64 constant.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` values by repeatedly doubling the hashed span."""
    hashes = values.astype(np.uint64) + GOLDEN_RATIO_64
    span = 1
    while span < length:
        step = min(span, length - span)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        span += step
    return mix64(hashes)


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & index_mask).view(np.int64)


def span_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each span delimited by ``starts``, ignoring trailing zeros."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    base = int(GOLDEN_RATIO_64)
    powers = np.full(len(values), base, dtype=np.uint64).cumprod()
    inverse_powers = np.full(
        len(values), pow(base, -1, 2**64), dtype=np.uint64
    ).cumprod()
    powers *= values
    return mix64(np.add.reduceat(powers, starts) * inverse_powers[starts])
