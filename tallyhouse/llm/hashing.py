"""Deterministic 64-bit hashes of words and n-grams, stable across machines and runs."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_digest

# Odd multipliers with well-distributed bits: the golden ratio and a SplitMix64 constant.
_MIX_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINALIZER_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_HALF_BITS = np.uint64(32)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = left * _MIX_MULTIPLIER
    mixed += right
    mixed ^= mixed >> _HALF_BITS
    mixed *= _FINALIZER_MULTIPLIER
    return mixed


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` symbols, in O(log window_size) passes."""
    hashes = symbols.astype(np.uint64, copy=False)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort an array of uniformly distributed hashes.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its hash. A stable sort then resolves the few resulting ties in linear time.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    approx_order = (packed & index_mask).view(np.int64)
    return approx_order.take(np.argsort(hashes.take(approx_order), kind="stable"))
