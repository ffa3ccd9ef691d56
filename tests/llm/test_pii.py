"""All names, numbers, addresses and keys in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.pii import (
    find_personal_data,
    fit_span_classifier,
    mask_personal_data,
)
from tallyhouse.llm.weak_supervision import estimate_reliabilities, fit_logistic
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    uses_python_udf,
)


def is_card(value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: 8 <= len(re.findall("[0-9]", v)) <= 15,
    ),
}


def brute_force(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark, sample):
    return fit_span_classifier(queries.read_table(spark, sample, "documents"))


def test_rule_based_spans_match_reference_rules(spark, classifier):
    fragments = "a@b.c|_d|@|.|-| |+|😀|é|1|255|256|007|1.2.3.4|4111 1111 1111 1111|+1 (555) 010-99|\n"
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments.split("|"), k=14)) for _ in range(600)),
    ]
    spans_df = find_personal_data(documents(spark, texts), classifier)
    assert not uses_python_udf(spans_df)
    for row in spans_df.collect():
        assert [span[:3] for span in row.spans if span.certain] == brute_force(
            row.text
        ), row.text


def test_classifier_masks_pii_and_ignores_lookalikes(spark, classifier):
    expected = {
        "Dear Ottilie Quarrendon, hello": "Dear [NAME], hello",
        "we met Maria Garcia there": "we met [NAME] there",
        "call me at (415) 555-0132.": "call me at [LOCAL_PHONE].",
        "SSN: 078-05-1120": "SSN: [SSN]",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "lives at 12 Made Up Street today": "lives at [ADDRESS] today",
        "é😀 a@b.cd,e@f.gh +12345678@x.yz ü": "é😀 [EMAIL],[EMAIL] [EMAIL] ü",
    }
    non_pii_texts = [
        "commit 0123456789abcdef0123456789abcdef",
        "The Big Apple had 12 000 visitors on 2024-01-28",
        "order number 415-555-0132 and version 1.2.3.400",
        *EDGE_CASE_TEXTS,
    ]
    masked_df = mask_personal_data(
        documents(spark, [*expected, *non_pii_texts]), classifier
    )
    assert not uses_python_udf(masked_df)
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == [
        *expected.values(),
        *non_pii_texts,
    ]


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(
    spark, classifier
):
    texts = ["1" * 300_000, "1 " * 150_000, "a" * 300_000, "a@b" + ".c" * 150_000]
    texts.append("é a@b.c" * 20_000)
    masked = collect_by_doc_id(mask_personal_data(documents(spark, texts), classifier))
    assert [masked[n].text for n in range(5)] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
    ]


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(
        rng.random((40_000, 5)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes[:30_000], axis=0, return_counts=True)

    estimated, posterior = estimate_reliabilities(
        patterns, counts, np.zeros(len(counts), bool)
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)

    weights = fit_logistic(
        patterns, posterior > 0.5, counts * abs(2 * posterior - 1), np.zeros(5)
    )
    model_margins, majority_margins = (
        (votes * true_labels)[30_000:] @ w for w in (weights, np.ones(5))
    )
    assert np.sign(model_margins).mean() > np.sign(majority_margins).mean() + 0.05


def test_report_span_counts_and_digests_match_reference_rules(spark, sample):
    report = collect_by_doc_id(queries.personal_data(spark, sample))
    for doc in queries.read_table(spark, sample, "documents").collect():
        spans, row = brute_force(doc.text), report[doc.doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", doc.text) or not row.spans
