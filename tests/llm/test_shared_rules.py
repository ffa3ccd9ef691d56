"""Contract tests for how all document operators preserve input rows and columns."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import pieces
from tallyhouse.llm.de_bruijn import remove_repeated_passages
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.kneser_ney import fit_kneser_ney
from tallyhouse.llm.minhash import near_duplicate_groups
from tallyhouse.llm.pii import find_personal_data, fit_span_classifier
from tallyhouse.llm.quality import fit_log_ratios, score_quality
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_sentence
from tests.support import as_multiset, run_cases


def as_benchmark_items(docs_df):
    return docs_df.withColumnRenamed("doc_id", "item_id")


# Each entry pairs an operator with the name of one of its output columns.
OPERATORS = {
    "pieces": (pieces.encode, "ids"),
    "groups": (near_duplicate_groups, "kept"),
    "scores": (lambda df: fit_kneser_ney(df).score(df), "score"),
    "quality": (lambda df: score_quality(df, fit_log_ratios(df, df)), "kept"),
    "passages": (remove_repeated_passages, "kept_text"),
    "personal": (lambda df: find_personal_data(df, fit_span_classifier(df)), "spans"),
    "leaks": (lambda df: flag_contaminated(df, as_benchmark_items(df)), "n_items"),
    "bytes": (remove_repeated_bytes, "kept_bytes"),
}
INTERNAL_COLUMN_NAMES = [
    "text_hash",
    "document",
    "digest",
    "start",
    "count",
    "_0",
    "a.b",
    "_lookup_doc_id",
]
TEXT = random_sentence(1, 120)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, TEXT),
    (9, TEXT),
    (9, TEXT),
    (9, "other"),
]


@pytest.fixture(scope="module")
def runs(request, spark):
    def run_operator(name, has_rows):
        operator, output_column = OPERATORS[name]
        extra_columns = {
            column: F.lit("mine") for column in [*INTERNAL_COLUMN_NAMES, output_column]
        }
        return operator(
            documents(spark, ROWS if has_rows else []).withColumns(extra_columns)
        ).toArrow()

    return run_cases(request, run_operator)


@pytest.mark.parametrize("has_rows", [True, False])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_input_and_overwrites_output_column(runs, name, has_rows):
    result = runs[name, has_rows].result()
    output_column = OPERATORS[name][1]
    expected = [
        (*row, *["mine"] * len(INTERNAL_COLUMN_NAMES)) for row in ROWS if has_rows
    ]
    assert as_multiset(
        result.select(["doc_id", "text", *INTERNAL_COLUMN_NAMES])
    ) == as_multiset(expected)
    assert result.column_names.count(output_column) == 1
    assert "mine" not in result[output_column].to_pylist()
