import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.quality import fit_log_ratios, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_sentence,
    split_words,
)

ZERO_WEIGHTS = np.zeros(8)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a\n\n\na\n a\na\r\na\n \n ", "<#é|>*", "a a a a"]
    texts.append(random_sentence(9, 300_000, 90))
    texts += [random_sentence(seed, 80, vocabulary=2 + seed) for seed in range(12)]
    scored = collect_by_doc_id(score_quality(documents(spark, texts), ZERO_WEIGHTS))
    assert [scored[index][2:8] for index in range(len(texts))] == list(
        map(brute_force, texts)
    )


def test_word_count_and_repetition_rules_at_thresholds(spark):
    repeated_text = f"{random_sentence(1, 25)} {random_sentence(1, 25)}"
    texts = [
        random_sentence(2, 49),
        random_sentence(2, 50),
        *(f"{repeated_text} {random_sentence(3, n)}" for n in (49, 50)),
    ]
    scored_df = score_quality(documents(spark, texts), ZERO_WEIGHTS, min_score=0.0)
    assert [row.kept for row in scored_df.orderBy("doc_id").collect()] == [
        False,
        True,
        False,
        True,
    ]


def test_log_ratios_are_zero_without_trusted_text(spark):
    docs_df = documents(spark, [(None, random_sentence(1, 60)), (1, None)])
    assert not fit_log_ratios(
        docs_df, documents(spark, [(None, ""), (1, ""), (1, ""), (7, "")])
    ).any()


def test_predictions_match_held_out_labels(spark, large_sample):
    docs_df = queries.read_table(spark, large_sample, "documents")
    is_held_out = F.col("doc_id") % 2 == 0
    trusted_df = queries.trusted_documents(spark, large_sample).filter(~is_held_out)
    labels_df = queries.read_table(spark, large_sample, "labels").filter(
        is_held_out & (F.col("toxic") == 0)
    )
    scored_df = score_quality(
        docs_df.join(labels_df, "doc_id"), fit_log_ratios(docs_df, trusted_df)
    )
    keep_rate = F.avg(F.col("kept").cast("int"))
    keep_rate_by_label = dict(
        scored_df.filter("NOT base_failed").groupBy("quality").agg(keep_rate).collect()
    )
    assert keep_rate_by_label[1] > 0.99
    assert keep_rate_by_label[0] < 0.05
