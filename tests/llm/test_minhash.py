import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import queries, statements
from tallyhouse.llm.minhash import (
    CirculantMinHash,
    drop_near_duplicates,
    near_duplicate_groups,
    hash_shingles,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    random_sentence,
    run_reference_sql,
    split_words,
)
from tests.support import as_multiset


def brute_force(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    groups = list(range(len(rows)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, text), shingles, group in zip(rows, shingle_sets, groups):
        member_ids = [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        component_id = min(member_ids, default=None)
        yield doc_id, text, len(shingles), component_id, doc_id == component_id


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return words


def test_groups_match_brute_force_near_threshold(spark, spread_out):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "One", "one two", "ONE  two", "École", "école"]
    for seed in range(6):
        base = edited = random_words(seed, 90)
        for _ in range(25):
            edited = apply_random_edits(edited, rng, rng.randrange(1, 4))
            texts += " ".join(edited), " ".join(
                apply_random_edits(base, rng, rng.randrange(1, 5))
            )
    texts += [
        random_sentence(7, 80) + " " + random_sentence(100 + n, n) for n in range(40)
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (5, texts[9]),
        (None, texts[3]),
        (None, "alone"),
    ]

    groups_df = near_duplicate_groups(documents(spark, rows), shingle_words=4)
    assert as_multiset(groups_df) == as_multiset(list(brute_force(rows, 4)))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = random_words(1, 104)
    long_text = random_sentence(2, 200_000)
    other_words = random_words(3, 104)
    texts = [words, words[:84], other_words, other_words[:83]]
    texts = [
        *map(" ".join, texts),
        long_text,
        long_text + " more",
        long_text + " " + random_sentence(4, 60_000),
    ]
    groups_df = near_duplicate_groups(documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert dict(groups_df.collect()) == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6}


def test_deduplicates_large_group_to_one_row(spark, spread_out):
    rng, base = random.Random(2), random_words(1, 200)
    near_duplicates = [
        (index, " ".join(apply_random_edits(base, rng, 1))) for index in range(1, 400)
    ]
    rows = (
        [(0, " ".join(base))] * 200 + near_duplicates + [(900, random_sentence(2, 50))]
    )
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 900]


def test_signature_agreement_approximates_jaccard_similarity():
    words = random_words(1, 1204)
    minhash = CirculantMinHash(bands=400, band_rows=5)
    left, right = (
        hash_shingles(" ".join(part).encode(), 5) for part in (words[:904], words[300:])
    )
    agreement = np.mean(minhash.signature(left) == minhash.signature(right))
    assert agreement == pytest.approx(600 / 1200, abs=0.04)


def test_report_matches_reference_sql(spark, sample):
    expected = run_reference_sql(sample, statements.NEAR_DUPLICATES_SQL)
    assert as_multiset(queries.near_duplicates(spark, sample)) == as_multiset(expected)
