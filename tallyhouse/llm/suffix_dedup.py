"""Exact substring deduplication using a distributed suffix sort.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
Suffixes with the same leading bytes share an anchor, so the suffix array is built in independent
buckets, one per anchor. Suffixes are shuffled as snippets: the bytes of a run of sliding windows.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.anchors import compute_anchor_runs, with_candidate_runs
from tallyhouse.llm.documents import (
    KEY_COLUMNS,
    select_keyed_text,
    slices,
    to_utf8,
    join_results,
    with_row_results,
)
from tallyhouse.llm.hashing import combine, rolling_hashes
from tallyhouse.llm.ranges import coverage_mask, expand_ranges, find_run_starts
from tallyhouse.llm.staging import stage
from tallyhouse.llm.suffix_sort import sort_suffixes
from tallyhouse.operators.joins import lookup

# Tasks batch whole buckets for sorting until the batch reaches this many bytes.
_SORT_BYTES = 1 << 18

# Within a bucket, suffixes are first partitioned by this many leading bytes, as in a radix pass.
_RADIX_BYTES = 4


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, bucket_snippets: int = 4096
) -> DataFrame:
    """Deduplicate substrings, adding `n_bytes`, `n_removed`, `n_spans` and `kept_bytes`.

    A byte of the UTF-8 text is removed if it lies in a `length`-byte window that also occurs
    elsewhere in the input, in the same document or another. All occurrences are removed, so
    duplicate rows match each other regardless of ID. `n_spans` counts the removed spans, which
    may split a multi-byte character.

    Buckets with more than `bucket_snippets` distinct snippets are split using longer anchors and,
    finally, whole windows. This bounds task memory without changing the result.
    """

    def to_byte_array(text: bytes) -> np.ndarray:
        return np.frombuffer(text, np.uint8)

    min_anchor_length = (length + 1) // 2
    is_repeated = (F.count("*") > 1) | F.bool_or("recurs")
    candidates = with_candidate_runs(
        select_keyed_text(docs), to_byte_array, length, min_anchor_length, is_repeated
    )
    segments = candidates.select(
        *KEY_COLUMNS, F.lit(0).alias("start"), to_utf8().alias("snippet"), "starts"
    )
    snippets = stage(_split_snippets(segments, length, min_anchor_length))

    for anchor_length in (length - length // 25, length):
        bucket_sizes = snippets.groupBy("anchor").agg(
            F.count_distinct("digest").alias("snippets")
        )
        hot_keys = stage(
            bucket_sizes.filter(F.col("snippets") > bucket_snippets).select("anchor")
        )
        if hot_keys.isEmpty():
            break
        segments = lookup(snippets, hot_keys, ["anchor"], "left_semi").select(
            *KEY_COLUMNS,
            "start",
            "snippet",
            F.lit(None).cast("array<int>").alias("starts"),
        )
        non_skewed = lookup(snippets, hot_keys, ["anchor"], "left_anti")
        snippets = stage(
            non_skewed.unionByName(_split_snippets(segments, length, anchor_length))
        )

    positions = snippets.select(*KEY_COLUMNS, "start", "digest")
    span = F.array(
        F.col("start") + F.col("first"), F.col("start") + F.col("last") + length
    )
    spans = (
        lookup(
            positions,
            stage(_find_repeated_windows(snippets, length)),
            ["digest"],
            "inner",
        )
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set(span).alias("kept_bytes"))
    )

    # The spans reuse the output column name `kept_bytes` to avoid overwriting any other column.
    inputs = [to_utf8(), F.flatten("kept_bytes")]
    schema = "n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    return with_row_results(
        join_results(docs, stage(spans)), _remove_byte_ranges, inputs, schema
    )


def _split_snippets(segments: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Split each `snippet` into one row per run of windows, limited to `starts` if not null."""

    def split(
        text: bytes, targets: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        runs = compute_anchor_runs(np.frombuffer(text, np.uint8), length, anchor_length)
        selection = (
            slice(None) if targets is None else np.searchsorted(runs[1], targets)
        )
        anchors, starts, window_counts = (values[selection] for values in runs[:3])
        bounds = zip(starts.tolist(), (starts + window_counts + length - 1).tolist())
        return anchors, starts, [text[start:end] for start, end in bounds]

    schema = "anchor array<long>, offset array<int>, snippet array<binary>"
    nested = with_row_results(
        segments, split, [F.col("snippet"), F.col("starts")], schema
    )
    runs = nested.select(
        *KEY_COLUMNS, "start", F.inline(F.arrays_zip("anchor", "offset", "snippet"))
    )
    return runs.select(
        *KEY_COLUMNS,
        (F.col("start") + F.col("offset")).alias("start"),
        "anchor",
        "snippet",
        F.substring(F.unhex(F.sha2("snippet", 256)), 1, 16).alias("digest"),
    )


def _find_repeated_windows(snippets: DataFrame, length: int) -> DataFrame:
    """Return the `first` and `last` repeated window offsets of each distinct snippet with repeats.

    A snippet has at most `length` windows, so those two windows cover all bytes between them.
    """

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in slices(batches) for row in zip(*batch.to_pydict().values())
        )
        buffer, buffered_bytes = [], 0
        for _, bucket in groupby(rows, itemgetter(1)):
            if buffered_bytes >= _SORT_BYTES:
                yield _find_repeats(buffer, length)
                buffer, buffered_bytes = [], 0
            for row in bucket:
                buffer.append(row)
                buffered_bytes += len(row[0])
        if buffer:
            yield _find_repeats(buffer, length)

    return (
        snippets.groupBy("snippet", "anchor", "digest")
        .count()
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort_buckets, "digest binary, first int, last int")
    )


def _find_repeats(
    rows: list[tuple[bytes, int, bytes, int]], length: int
) -> pa.RecordBatch:
    """Find repeated windows in complete buckets by sorting suffixes and counting occurrences."""
    snippets, anchors, digests, counts = zip(*rows)
    data = np.frombuffer(b"".join(snippets), np.uint8)
    sizes = np.array([len(snippet) for snippet in snippets])
    offsets = np.cumsum(sizes) - sizes
    snippet_ids = np.repeat(np.arange(len(rows)), sizes)

    starts = expand_ranges(offsets, sizes - length + 1)
    prefix_hashes = rolling_hashes(data, min(_RADIX_BYTES, length))[starts]
    buckets = combine(
        np.array(anchors).view(np.uint64)[snippet_ids[starts]], prefix_hashes
    )
    order = np.argsort(buckets)
    sorted_starts, equals_next = sort_suffixes(
        data, starts[order], buckets[order], length
    )

    window_ids = np.cumsum(np.append(0, ~equals_next[:-1]))
    occurrences = np.bincount(window_ids, np.array(counts)[snippet_ids[sorted_starts]])
    repeats = np.sort(sorted_starts[occurrences[window_ids] > 1])
    run_starts = find_run_starts(snippet_ids[repeats])
    matched = snippet_ids[repeats[run_starts]]
    return pa.record_batch(
        {
            "digest": pa.array(digests, pa.binary()).take(matched),
            "first": (repeats[run_starts] - offsets[matched]).astype(np.int32),
            "last": (
                np.maximum.reduceat(repeats, run_starts) - offsets[matched]
            ).astype(np.int32),
        }
    )


def _remove_byte_ranges(
    text: bytes, bounds: np.ndarray | None
) -> tuple[int, int, int, bytes]:
    if bounds is None:
        return len(text), 0, 0, text
    mask = coverage_mask(len(text), bounds[::2], bounds[1::2])
    kept_bytes = np.frombuffer(text, np.uint8)[~mask].tobytes()
    return (
        len(text),
        len(text) - len(kept_bytes),
        int(mask[find_run_starts(mask)].sum()),
        kept_bytes,
    )
