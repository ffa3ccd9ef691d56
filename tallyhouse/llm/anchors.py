"""A prefilter for duplicate windows that prunes most of a corpus with no false negatives.

A window's anchor is its minimizer (Roberts et al., 2004): the shorter n-gram within it that has
the smallest hash. Identical windows have the same anchor, and adjacent windows usually share one,
so a single row can represent a whole run of windows.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import KEY_COLUMNS, to_utf8, with_row_results
from tallyhouse.llm.hashing import rolling_hashes
from tallyhouse.llm.staging import stage, staged
from tallyhouse.operators.joins import lookup

# Number of windows hashed at a time in a long text.
_CHUNK_SIZE = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)

_RUNS_SCHEMA = (
    "anchor array<long>, start array<int>, windows array<int>, recurs array<boolean>"
)


def compute_anchor_runs(
    symbols: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Split a sequence's windows into runs of at most `window` windows that share an anchor.

    Returns each run's anchor, its first window, its number of windows, and whether the anchor
    recurs within it, as it does in periodic text.
    """
    n_windows = max(len(symbols) - window + 1, 0)
    anchors = np.empty(n_windows, np.uint64)
    positions = np.empty(n_windows, np.int32)
    for start in range(0, n_windows, _CHUNK_SIZE):
        ngram_hashes = rolling_hashes(
            symbols[start : start + _CHUNK_SIZE + window - 1], anchor_length
        )
        min_indices = _sliding_argmin(ngram_hashes, window - anchor_length + 1)
        anchors[start : start + _CHUNK_SIZE] = ngram_hashes[min_indices]
        positions[start : start + _CHUNK_SIZE] = min_indices + start

    is_boundary = np.ones(n_windows + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    bounds = np.flatnonzero(is_boundary)
    for long_run in np.flatnonzero(np.diff(bounds) > window):
        is_boundary[bounds[long_run] : bounds[long_run + 1] : window] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    starts, ends = bounds[:-1], bounds[1:]
    return (
        anchors[starts].view(np.int64),
        starts,
        ends - starts,
        positions[starts] != positions[ends - 1],
    )


def with_candidate_runs(
    texts: DataFrame,
    to_symbols: Callable[[bytes], np.ndarray],
    window: int,
    anchor_length: int,
    is_repeated: Column,
) -> DataFrame:
    """Filter to `texts` that may contain duplicates, adding candidate run `starts` and `windows`.

    `is_repeated` is an aggregate over one anchor's runs and can reference `doc_id` and `recurs`.
    """

    def compute_runs(text: bytes) -> tuple[np.ndarray, ...]:
        return compute_anchor_runs(to_symbols(text), window, anchor_length)

    with staged(
        with_row_results(texts, compute_runs, [to_utf8()], _RUNS_SCHEMA).drop("text")
    ) as run_arrays:
        runs = run_arrays.select(
            *KEY_COLUMNS, F.inline(F.arrays_zip("anchor", "start", "windows", "recurs"))
        )
        repeated_anchors = (
            runs.groupBy("anchor").agg(is_repeated.alias("repeated")).filter("repeated")
        )
        candidates = stage(
            lookup(runs, repeated_anchors.select("anchor"), ["anchor"], "left_semi")
            .groupBy(*KEY_COLUMNS)
            .agg(
                F.array_sort(F.collect_set(F.struct("start", "windows"))).alias("runs")
            )
            .select(*KEY_COLUMNS, F.col("runs.start").alias("starts"), "runs.windows")
        )
    return lookup(texts, candidates, KEY_COLUMNS, "inner")


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)
