import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import gram_counts, kneser_ney, queries
from tallyhouse.llm.gram_counts import GramCounts
from tallyhouse.llm.hash_arrays import ShardedHashTable
from tallyhouse.llm.kneser_ney import estimate_discounts, fit_kneser_ney
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    random_sentence,
    split_words,
)

START, END = object(), object()


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(ascii_lower(text)) + [END]
    return list(zip(*(tokens[offset:] for offset in range(order))))


def brute_force(texts, order):
    """Return an n-gram probability function using the textbook Kneser-Ney recursion over dicts."""
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounted_counts = {}
    backoff_mass = defaultdict(float)
    context_totals = Counter()
    for ngram_counts in counts.values():
        count_of_counts = Counter(ngram_counts.values())
        discounts = estimate_discounts(
            *(count_of_counts[count] for count in (1, 2, 3, 4))
        )
        for ngram, count in ngram_counts.items():
            discounted_counts[ngram] = count - discounts[min(count, 3)]
            backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            context_totals[ngram[:-1]] += count

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        backoff_prob = probability(ngram[1:])
        total = context_totals[ngram[:-1]]
        return (
            (discounted_counts.get(ngram, 0) + backoff_mass[ngram[:-1]] * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    return probability


def zipf_text(rng):
    return " ".join(
        f"W{int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(120))
    )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "_MIN_WAVE_SHARDS", 2**order)
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "w1 " * 70_000,
        *(zipf_text(rng) for _ in range(200)),
    ]
    texts = [*train_texts[:30], "never seen", *(zipf_text(rng) for _ in range(20))]
    model = fit_kneser_ney(documents(spark, train_texts), order, shard_tokens=12_000)
    scored = collect_by_doc_id(model.score(documents(spark, texts)))
    probability = brute_force(train_texts, order)

    unigram_counts = Counter(
        ngram for text in train_texts for ngram in extract_ngrams(text, 1)
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    assert model.train_tokens == unigram_counts.total()
    for index, text in enumerate(texts):
        row, counts = scored[index], [
            unigram_counts[ngram] for ngram in extract_ngrams(text, 1)
        ]
        expected = sum(
            math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
        )
        assert (row.n_tokens, row.n_known) == (len(counts), np.count_nonzero(counts))
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in counts)
        )
        assert row.score == pytest.approx(expected)

    context = extract_ngrams("w1 w2 w1", order)[-1][:-1]
    assert sum(
        probability(context + word) for word in [*unigram_counts, ("?",)]
    ) == pytest.approx(1)


def test_estimates_discounts_from_count_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0, 0.5, 1.4, 2.0])
    assert estimate_discounts(3, 1, 0, 0) == pytest.approx([0, 0.5, 1.0, 1.5])


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_kneser_ney(documents(spark, []))
    row = model.score(documents(spark, [random_sentence(1, 500_000)])).first()
    assert (row.n_tokens, row.n_known, row.score) == (500_001, 0, 0)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    held_out_df = queries.language_model_scores(spark, sample).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_merge_sums_counts_across_multiple_batches(monkeypatch):
    monkeypatch.setattr(gram_counts, "_PENDING_ROWS", 2)
    block = GramCounts.sum(
        [np.array([7, 2**40, 7], np.uint64)], [np.array([200, 1, 55], np.uint8)]
    )
    merged = GramCounts.merge([block.block(slice(None))] * 5, 1)
    assert dict(zip(merged.words[0].tolist(), merged.counts[0].tolist())) == {
        7: 1275,
        2**40: 5,
    }


@pytest.mark.parametrize("mounted", [True, False])
def test_hash_table_returns_stored_values_and_zero_for_missing_keys(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(ShardedHashTable, "_is_mounted", lambda self: mounted)
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 400_000, np.uint64))
    table = ShardedHashTable((tmp_path / "arrays").as_uri(), 2, 1)
    stored_keys = keys[::2]
    for shard, shard_slice in table.shards(stored_keys):
        table.write(
            shard, stored_keys[shard_slice], [stored_keys[shard_slice] % 1000 + 1]
        )
    table.publish(spark, frozenset(range(4)))
    assert (table.lookup(stored_keys)[:, 0] == stored_keys % 1000 + 1).all()
    assert not table.lookup(keys[1::2]).any()
