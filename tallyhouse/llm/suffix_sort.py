"""Suffix merge sort using polynomial hash comparisons, verified against the raw bytes."""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.ranges import find_run_starts

# A Mersenne prime, small enough for the product of two residues to fit in 63 bits.
MODULUS = 2**31 - 1

_PAIR_BATCH_SIZE = 4096


class PrefixHashes:
    """Polynomial hashes of all prefixes of `data`, for constant-time substring equality checks."""

    def __init__(self, data: np.ndarray, base: int, modulus: int = MODULUS):
        powers = np.ones(1, np.int64)
        while len(powers) < len(data):
            next_powers = powers[: len(data) - len(powers)] * pow(
                base, len(powers), modulus
            )
            powers = np.append(powers, next_powers % modulus)
        self._sums = np.append(0, np.cumsum(data * powers % modulus) % modulus)
        self._data = data
        self._powers = powers
        self._modulus = modulus

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, capped at `depth`."""
        lengths = np.full(len(left), depth)
        mismatched = np.flatnonzero(~self._comparer(left, right)(depth))
        hashes_match = self._comparer(left[mismatched], right[mismatched])
        lcp = np.zeros(len(mismatched), np.int64)
        for bit in reversed(range(depth.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), depth)
            lcp = np.where(hashes_match(candidate), candidate, lcp)
        lengths[mismatched] = lcp
        return lengths

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether the `depth` bytes at `left` are lexicographically <= those at `right`."""
        offset = np.minimum(self.common_extension(left, right, depth), depth - 1)
        return self._data[left + offset] <= self._data[right + offset]

    def _comparer(self, left: np.ndarray, right: np.ndarray):
        """Build a substring equality predicate, scaling each hash by the other side's power."""
        sums = self._sums
        left_scale = self._powers[right]
        right_scale = self._powers[left]
        start_diff = (
            sums[left] * left_scale - sums[right] * right_scale
        ) % self._modulus

        def hashes_match(length: np.ndarray | int) -> np.ndarray:
            end_diff = (
                sums[left + length] * left_scale - sums[right + length] * right_scale
            )
            return end_diff % self._modulus == start_diff

        return hashes_match


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes, within each run of `buckets`.

    Returns the sorted starts and a mask of suffixes equal to the next one in their bucket. The
    result is exact: adjacent suffixes are verified byte by byte, and the sort is retried with a
    different base if a hash collision left any out of order.
    """
    bucket_starts = find_run_starts(buckets)
    bucket_sizes = np.diff(bucket_starts, append=len(starts))
    ranks = np.arange(len(starts)) - np.repeat(bucket_starts, bucket_sizes)
    pair_idx = np.flatnonzero(ranks) - 1
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        sorted_starts = _mergesort(
            PrefixHashes(data, base, modulus), starts, ranks, depth
        )
        diffs = _compare_bytes(
            data, sorted_starts[pair_idx], sorted_starts[pair_idx + 1], depth
        )
        if (diffs <= 0).all():
            equals_next = np.zeros(len(starts), bool)
            equals_next[pair_idx] = diffs == 0
            return sorted_starts, equals_next


def _mergesort(
    hashes: PrefixHashes, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Run a bottom-up merge sort, vectorised across all buckets.

    Binary search finds each right-run suffix's insertion point in the left run. The left run's
    suffixes then fill the remaining positions.
    """
    width = 1
    while width <= ranks.max(initial=0):
        right = np.flatnonzero(ranks & width)
        high = right - ranks[right] % width
        low, active = high - width, np.arange(len(right))
        while len(active):
            middle = (low[active] + high[active]) // 2
            sorts_after = hashes.in_order(starts[middle], starts[right[active]], depth)
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
            active = active[low[active] < high[active]]
        # Force monotonic insertion points so that a hash collision cannot drop any suffixes.
        positions = np.maximum.accumulate(low) + ranks[right] % width
        merged = np.empty_like(starts)
        is_free = np.ones(len(starts), bool)
        merged[positions], is_free[positions] = starts[right], False
        merged[is_free] = np.delete(starts, right)
        starts, width = merged, 2 * width
    return starts


def _compare_bytes(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return the difference at each pair's first mismatching byte, or zero if there is none."""
    windows = sliding_window_view(data, depth)
    diffs = np.empty(len(left), np.int16)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        offset = (windows[left[batch]] != windows[right[batch]]).argmax(axis=1)
        diffs[batch] = (
            data[left[batch] + offset].astype(np.int16) - data[right[batch] + offset]
        )
    return diffs
