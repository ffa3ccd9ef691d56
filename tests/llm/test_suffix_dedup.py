import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.anchors import compute_anchor_runs
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.suffix_sort import MODULUS, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_sentence,
)
from tests.support import as_multiset


def brute_force(rows, length):
    def iter_windows(data):
        return (data[pos : pos + length] for pos in range(len(data) - length + 1))

    encoded = [(text or "").encode() for _, text in rows]
    counts = Counter(window for data in encoded for window in iter_windows(data))
    for row, data in zip(rows, encoded):
        duplicate_mask = bytearray(len(data))
        for pos, window in enumerate(iter_windows(data)):
            if counts[window] > 1:
                duplicate_mask[pos : pos + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield *row, len(data), len(data) - len(kept_bytes), len(
            re.findall(b"x+", duplicate_mask)
        ), kept_bytes


@pytest.mark.parametrize(
    ("length", "bucket_snippets"), [(400, 4096), (50, 2), (9, 4096)]
)
def test_removal_matches_brute_force(spark, spread_out, length, bucket_snippets):
    rng = random.Random(length)
    source = random_sentence(0, length)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * length,
        "b" * (length + 1),
        "cde" * length,
        "é😀" * length + "!",
    ]
    texts += [
        random_sentence(50, length // 3) * 2,
        "".join(rng.choices("01", k=3 * length)),
    ]
    for seed in range(40):
        starts = [rng.randrange(len(source)) for _ in range(2)]
        parts = [
            source[start : start + rng.randrange(length // 2, length * 3 // 2)]
            for start in starts
        ]
        texts.append(random_sentence(seed + 1, seed).join(parts))
    unrelated_text = random_sentence(99, length)
    rows = [
        *enumerate(texts),
        (7, unrelated_text),
        (7, unrelated_text),
        (None, texts[20]),
        (None, None),
    ]

    result_df = remove_repeated_bytes(documents(spark, rows), length, bucket_snippets)
    assert as_multiset(result_df) == as_multiset(list(brute_force(rows, length)))


def test_removes_400_byte_repeats_but_keeps_399_byte_repeats_in_long_text(spark):
    long_text = "".join(random.Random(1).choices("abcdefgh", k=1_500_000))
    texts = [
        long_text,
        f"<{long_text[-400:]}>",
        f"<{long_text[:399]}>",
        long_text[65_300:65_800],
    ]
    results = collect_by_doc_id(remove_repeated_bytes(documents(spark, texts)))
    assert [results[index].n_removed for index in range(4)] == [900, 400, 0, 500]
    assert (results[0].n_spans, results[1].kept_bytes) == (2, b"<>")


@pytest.mark.parametrize("modulus", [MODULUS, 251])
@pytest.mark.parametrize("seed", range(5))
def test_suffix_sort_is_exact_despite_hash_collisions(seed, modulus):
    data = np.random.default_rng(seed).integers(0, 2, 90, np.uint8)
    starts = np.arange(80)
    sorted_starts, equals_next = sort_suffixes(data, starts, starts // 37, 7, modulus)

    keys = [(start // 37, data[start : start + 7].tobytes()) for start in sorted_starts]
    assert sorted(sorted_starts) == list(starts)
    assert keys == sorted(keys)
    assert equals_next.tolist() == [a == b for a, b in zip(keys, [*keys[1:], None])]


def test_equal_windows_have_equal_anchors():
    symbols = np.random.default_rng(1).integers(0, 2, 70_000, np.uint8)
    anchors, _, run_lengths, _ = compute_anchor_runs(symbols, 12, 6)
    anchor_by_window = {}
    assert run_lengths.max() <= 12 and run_lengths.sum() == len(symbols) - 11
    for pos, anchor in enumerate(np.repeat(anchors, run_lengths)):
        assert (
            anchor_by_window.setdefault(symbols[pos : pos + 12].tobytes(), anchor)
            == anchor
        )
