"""Sorted arrays of hashes and values, written in shards by tasks and memory-mapped by workers."""

import os
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tallyhouse.llm.hashing import argsort_hashes
from tallyhouse.llm.ranges import find_run_starts

# Hash layout, high bits first: the shard id, this many index bits, then a 32-bit stored remainder.
_INDEX_BITS = 16


@dataclass
class ShardedHashTable:
    """A map from 64-bit hashes to `width` counts, in `2 ** shard_bits` files under `folder`.

    An entry takes 5-8 bytes: 32 bits of its hash and a dictionary code for its row of values, as
    few rows are distinct. With a million entries per shard, the false positive rate is about one in
    300 million lookups. `filled` holds the ids of the shards that were written.
    """

    folder: str
    shard_bits: int
    width: int
    filled: frozenset[int] = frozenset()
    _mapped: dict[int, list[np.ndarray]] = field(
        default_factory=dict, init=False, repr=False
    )

    def shards(self, keys: np.ndarray) -> list[tuple[int, slice]]:
        """Partition sorted `keys` by shard, returning (shard id, slice) pairs."""
        shard_ids = keys >> np.uint64(64 - self.shard_bits)
        bounds = pairwise([*find_run_starts(shard_ids).tolist(), len(keys)])
        return [(int(shard_ids[start]), slice(start, end)) for start, end in bounds]

    def write(self, shard: int, keys: np.ndarray, values: list[np.ndarray]) -> None:
        """Write a shard's sorted keys and values atomically, so tasks can be retried."""
        slots, remainders = self._split(keys)
        rows = np.stack(values, axis=1, dtype=np.int64, casting="unsafe")
        row_type = pa.binary(rows.itemsize * self.width)
        encoded = pa.Array.from_buffers(row_type, len(rows), [None, pa.py_buffer(rows)])
        encoded = encoded.dictionary_encode()
        distinct_rows = np.frombuffer(
            b"".join(encoded.dictionary.to_pylist()), np.int64
        )
        arrays = {
            "index": np.searchsorted(slots, np.arange((1 << _INDEX_BITS) + 1)).astype(
                np.int32
            ),
            "remainders": remainders,
            "codes": encoded.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded.dictionary))
            ),
            "values": distinct_rows,
        }
        batch = pa.record_batch({name: [array] for name, array in arrays.items()})

        file_system, folder = self._file_system()
        file_system.create_dir(folder)
        temp_path = f"{folder}/.draft-{uuid4().hex}"
        with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        file_system.move(temp_path, f"{folder}/{shard}.arrow")

    def publish(self, spark: SparkSession, written_shards: frozenset[int]) -> None:
        """Make the written shards available for lookups.

        A mounted folder is memory-mapped in place. For any other storage, Spark downloads a copy to
        each executor, including replacement executors.
        """
        self.filled = written_shards
        if written_shards and not self._is_mounted():
            spark.sparkContext.addFile(self.folder, recursive=True)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return a row of values for each key, with zeros for missing keys."""
        rows, inverse = self.lookup_distinct(keys)
        return rows.take(inverse, axis=0)

    def lookup_distinct(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of values per distinct key, and inverse indices mapping `keys` to rows."""
        order = argsort_hashes(keys)
        inverse = np.empty(len(keys), np.intp)
        sorted_keys = keys.take(order)
        run_starts = find_run_starts(sorted_keys)
        inverse[order] = np.repeat(
            np.arange(len(run_starts)), np.diff(run_starts, append=len(keys))
        )
        unique_keys = sorted_keys.take(run_starts)
        rows = np.zeros((len(run_starts), self.width), np.int64)
        for shard, key_slice in self.shards(unique_keys):
            if shard in self.filled:
                rows[key_slice] = self._search(shard, unique_keys[key_slice])
        return rows, inverse

    def _search(self, shard: int, keys: np.ndarray) -> np.ndarray:
        """Run a vectorized binary search for all keys, each within its index slot."""
        index, remainders, codes, values = self._map(shard)
        slots, targets = self._split(keys)
        start = index.take(slots).astype(np.intp)
        end = index.take(slots + 1).astype(np.intp)
        last, position = end - 1, start - 1
        for bit in reversed(range(int((end - start).max()).bit_length())):
            probe = np.minimum(position + (1 << bit), last)
            position += (probe - position) * (remainders.take(probe) <= targets)
        rows = values.reshape(-1, self.width).take(codes.take(position), axis=0)
        rows[
            np.flatnonzero((position < start) | (remainders.take(position) != targets))
        ] = 0
        return rows

    def _map(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            folder = urlsplit(self.folder).path
            if not self._is_mounted():
                folder = SparkFiles.get(os.path.basename(folder))
            with pa.memory_map(f"{folder}/{shard}.arrow") as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self._mapped[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._mapped[shard]

    def _split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        local_keys = keys << np.uint64(self.shard_bits) >> np.uint64(32 - _INDEX_BITS)
        return (local_keys >> np.uint64(32)).view(np.int64), local_keys.astype(
            np.uint32
        )

    def _is_mounted(self) -> bool:
        return urlsplit(self.folder).scheme in ("", "file")

    def _file_system(self) -> tuple[fs.FileSystem, str]:
        if self._is_mounted():
            return fs.LocalFileSystem(), urlsplit(self.folder).path
        return fs.FileSystem.from_uri(self.folder.replace("s3a://", "s3://", 1))
