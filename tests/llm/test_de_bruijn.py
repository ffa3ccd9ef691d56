import random

import pytest

from tallyhouse.llm import de_bruijn, queries, statements
from tallyhouse.llm.de_bruijn import (
    compact_paths,
    remove_repeated_passages,
    find_repeated_edges,
)
from tallyhouse.llm.hashing import word_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    random_sentence,
    run_reference_sql,
    split_words,
)
from tests.support import as_multiset


def brute_force(rows, window):
    def extract_ngrams(text):
        words = split_words(text)
        return zip(*(words[offset:] for offset in range(window)))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in extract_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        removed = set()
        for pos, ngram in enumerate(extract_ngrams(text)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed.update(range(pos, pos + window))
        kept_words = [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        yield doc_id, text, len(split_words(text)), len(removed), " ".join(kept_words)


@pytest.mark.parametrize("window", [2, 5, 13])
def test_removal_matches_brute_force(spark, spread_out, window):
    rng = random.Random(window)
    source = random_words(0, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 40,
        "b " + "a " * 20,
        "a b " * 30,
        "b a " * 9,
    ]
    texts += [random_sentence(seed, 120, vocabulary=2) for seed in range(15)]
    for seed in range(60):
        starts = [rng.randrange(150) for _ in range(3)]
        parts = [source[start : start + rng.randrange(8, 40)] for start in starts]
        texts.append(
            "\n".join(
                " ".join(part + random_words(seed + 1, seed % 3)) for part in parts
            )
        )
    rng.shuffle(texts)
    texts += texts[:20]
    unrelated_text = random_sentence(99, 30)
    rows = [
        *enumerate(texts),
        (-1, unrelated_text),
        (-1, unrelated_text),
        (-1, unrelated_text + " x"),
        (None, texts[7]),
    ]

    assert as_multiset(
        remove_repeated_passages(documents(spark, rows), window)
    ) == as_multiset(list(brute_force(rows, window)))


def test_removes_passage_repeated_from_end_of_long_text(spark):
    words = random_words(1, 200_000)
    texts = [
        " ".join(words),
        " ".join(["new", *words[-90_000:], "words"]),
        " ".join(words[-12:]),
    ]
    results = collect_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    assert [results[index].n_removed for index in range(3)] == [0, 90_000, 0]
    assert results[1].kept_text == "new words"


def test_duplicate_rows_are_not_double_counted(spark):
    words = random_words(1, 60)
    rows = [(1, " ".join(words)), (2, " ".join([*words, "end"]))]
    rows += [(3, " ".join(words[20:40]))] * 2
    assert as_multiset(remove_repeated_passages(documents(spark, rows))) == as_multiset(
        list(brute_force(rows, 13))
    )


def test_compacted_paths_split_where_walks_merge_or_branch(spark):
    walks = {1: [1, 2, 3, 4, 5, 6, 7], 2: [1, 2, 3, 4, 5, 6, 7], 3: [9, 4, 5, 8]}
    edges_df = spark.createDataFrame(
        [
            (doc_id, 0, pos, *nodes[pos : pos + 2])
            for doc_id, nodes in walks.items()
            for pos in range(len(nodes) - 1)
        ],
        "doc_id long, text_hash long, position int, tail long, head long",
    )
    paths_df = compact_paths(find_repeated_edges(edges_df))
    assert sorted(paths_df.select("tail", "edges").collect()) == [
        (1, 3),
        (4, 1),
        (5, 2),
    ]


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        de_bruijn, "word_hashes", lambda words: word_hashes([w[1:] for w in words])
    )
    texts = [
        " ".join(prefix + word for word in random_words(1, 30)) for prefix in "xyx"
    ]
    results = collect_by_doc_id(
        remove_repeated_passages(documents(spark, [*texts[:2], texts[2] + " end"]))
    )
    assert [results[index].n_removed for index in range(3)] == [0, 0, 30]


def test_report_matches_reference_sql(spark, sample):
    expected = run_reference_sql(sample, statements.REPEATED_PASSAGES_SQL)
    assert as_multiset(queries.repeated_passages(spark, sample)) == as_multiset(
        expected
    )
