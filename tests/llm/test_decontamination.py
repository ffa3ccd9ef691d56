import random

import pytest

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import (
    find_leaks,
    flag_contaminated,
    join_within_hamming_radius,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    random_sentence,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("radius", [0, 6, 15])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, radius):
    def create_fingerprints_df(values, id_column):
        rows = [(index, value - 2**63) for index, value in enumerate(values)]
        return spark.createDataFrame(rows, f"{id_column} int, fingerprint long")

    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for value in indexed
        for distance in range(20)
    ]
    pairs_df = join_within_hamming_radius(
        create_fingerprints_df(probes, "probe"),
        create_fingerprints_df(indexed, "entry"),
        radius,
    )
    assert sorted(pairs_df.select("probe", "entry").collect()) == [
        (probe, entry)
        for probe, a in enumerate(probes)
        for entry, b in enumerate(indexed)
        if (a ^ b).bit_count() <= radius
    ]


@pytest.mark.parametrize("broadcast_entries", [0, 1_000_000])
def test_finds_exact_and_fuzzy_matches_at_any_offset(
    spark, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ENTRIES", broadcast_entries)
    words = random_words(1, 54)
    other_item = random_sentence(2, 20)
    item = " ".join(words)
    items = [
        (1, item),
        (1, item),
        (2, other_item),
        (3, "Große Frage?"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        f"{random_sentence(3, 300_000)} {item}",
        "!! ".join(words).upper(),
        " ".join([*words[:20], "changed", *words[21:]]),
        " ".join(words[:44]),
        " ".join(words[:43]),
        " ".join([*words[:27], *random_words(4, 60), *words[27:]]),
        f"{other_item} {item} GROSSE frage",
        *EDGE_CASE_TEXTS,
    ]
    leaks_df = find_leaks(
        documents(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert sorted(
        leaks_df.select("doc_id", "item_id", "start", "similarity").collect()
    ) == [
        (0, 1, 300_000, 1.0),
        (1, 1, 0, 1.0),
        (2, 1, 0, 0.9),
        (3, 1, 0, 0.8),
        (6, 1, 20, 1.0),
        (6, 2, 0, 1.0),
        (6, 3, 74, 1.0),
    ]


def test_boilerplate_shared_across_items_is_downweighted(spark):
    preamble = random_sentence(1, 60)
    items = [
        (index, f"{preamble} {random_sentence(index + 2, 10)}") for index in range(30)
    ]
    items += [
        (None, random_sentence(50, 9)),
        (41, random_sentence(51, 9)),
        (40, random_sentence(51, 9)),
    ]
    docs_df = documents(
        spark, [preamble, items[3][1], random_sentence(50, 9), random_sentence(51, 9)]
    )
    flagged = collect_by_doc_id(
        flag_contaminated(docs_df, spark.createDataFrame(items, ITEMS_SCHEMA))
    )
    assert [flagged[index][2:] for index in range(4)] == [
        (False, 0, None, 0.0),
        (True, 1, 3, 1.0),
        (True, 1, None, 1.0),
        (True, 2, 40, 1.0),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contaminated(
        documents(spark, EDGE_CASE_TEXTS), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False] * len(
        EDGE_CASE_TEXTS
    )


def test_report_flags_documents_containing_benchmark_items(spark, sample):
    items = [
        row.text.upper()
        for row in queries.read_table(spark, sample, "benchmark").collect()
    ]
    docs = queries.read_table(spark, sample, "documents").collect()
    expected_ids = {
        doc.doc_id for doc in docs if any(item in doc.text.upper() for item in items)
    }
    assert expected_ids
    assert (
        set(
            collect_by_doc_id(
                queries.benchmark_leaks(spark, sample).filter("contaminated")
            )
        )
        == expected_ids
    )
