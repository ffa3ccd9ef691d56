"""Columnar n-gram counts and their compact serialization for shuffles.

Shuffling one row per n-gram would cost about 30 bytes each. One block per shard costs 5-6 bytes per
n-gram, because frequent words have small ids and a column's byte planes are compressed separately.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.hashing import combine, argsort_hashes
from tallyhouse.llm.ranges import find_run_starts

BLOCK_TYPE = pa.list_(pa.list_(pa.binary()))

# A task aggregates its buffered blocks whenever they reach this many rows.
_PENDING_ROWS = 1 << 21


def hash_ngrams(words: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each n-gram, given one array of word ids per n-gram position."""
    keys = np.ones(len(words[0]), np.uint64)
    for ids in words:
        keys = combine(keys, ids)
    return keys


class GramCounts(NamedTuple):
    """Distinct n-grams sorted by `keys`, with one array per word position and per count."""

    keys: np.ndarray
    words: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def sum(
        cls, words: Sequence[np.ndarray], counts: Sequence[np.ndarray]
    ) -> "GramCounts":
        """Sum the counts by n-gram."""
        keys = hash_ngrams(words)
        order = argsort_hashes(keys)
        run_starts = find_run_starts(keys[order])
        unique_indices = order[run_starts]
        sums = [
            _downcast(np.add.reduceat(column[order], run_starts, dtype=np.uint64))
            for column in counts
        ]
        return cls(keys[unique_indices], [ids[unique_indices] for ids in words], sums)

    @classmethod
    def merge(
        cls, blocks: Iterable[list[list[bytes]]], length: int
    ) -> "GramCounts | None":
        """Merge blocks of n-grams of the same `length`. Memory scales with the distinct n-grams."""

        def aggregate(parts: list[list[np.ndarray]]) -> "GramCounts":
            columns = [np.concatenate(column) for column in zip(*parts)]
            return cls.sum(columns[:length], columns[length:])

        parts, pending_rows = [], 0
        for block in blocks:
            if pending_rows >= _PENDING_ROWS:
                merged = aggregate(parts)
                parts, pending_rows = [merged.words + merged.counts], 0
            parts.append([_unpack_byte_planes(planes) for planes in block])
            pending_rows += len(parts[-1][0])
        return aggregate(parts) if parts else None

    def block(self, row_slice: slice) -> list[list[bytes]]:
        """Serialize a slice of the n-grams as a compressed block."""
        return [
            list(_pack_byte_planes(column[row_slice]))
            for column in self.words + self.counts
        ]


def _downcast(column: np.ndarray) -> np.ndarray:
    return column.astype(np.min_scalar_type(column.max(initial=0)))


def _pack_byte_planes(column: np.ndarray) -> Iterator[bytes]:
    compressor = zstandard.ZstdCompressor(level=1)
    for shift in range(0, max(int(column.max()).bit_length(), 1), 8):
        yield compressor.compress((column >> shift).astype(np.uint8))


def _unpack_byte_planes(planes: list[bytes]) -> np.ndarray:
    dtype = np.min_scalar_type(256 ** len(planes) - 1)
    decompressor = zstandard.ZstdDecompressor()
    arrays = (
        np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes
    )
    return sum(
        array.astype(dtype) << 8 * byte_index for byte_index, array in enumerate(arrays)
    )
