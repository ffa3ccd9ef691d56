import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_sentence,
)
from tests.support import run_cases

BENCHMARK_ITEM = random_sentence(100, 30, 300)
CLEAN_TEXTS = [random_sentence(seed, 150, 300) for seed in range(40)]
# The email address and the all-caps text are synthetic test data.
INJECTED_DOCS = {
    50: CLEAN_TEXTS[0],
    51: CLEAN_TEXTS[1] + " more",
    52: f"{random_sentence(101, 80, 300)} {BENCHMARK_ITEM}",
    53: f"{random_sentence(102, 80, 300)} nobody@example.com",
    54: random_sentence(103, 150, 300).upper().replace(" ", "!! "),
    55: "too short",
    56: None,
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark, [*enumerate(CLEAN_TEXTS), (2, CLEAN_TEXTS[2]), *INJECTED_DOCS.items()]
    )
    labels = [*((index, 1, 0) for index in range(30)), (None, 1, 0), (54, None, None)]
    tables = {
        "documents": docs_df.withColumn("n_chars", F.length("text").cast("long")),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, corpus):
    result_df = corpus_pipeline.run(spark, corpus)
    rows = collect_by_doc_id(pieces.decode(result_df))
    assert (sorted(rows), result_df.count()) == ([*range(40), 53], 41)
    assert [rows[index].decoded for index in range(40)] == CLEAN_TEXTS
    assert rows[53].decoded == f"{random_sentence(102, 80, 300)} [EMAIL]"
    assert rows[53].n_chars == len(rows[53].text)


@pytest.fixture(scope="module")
def runs(request, spark, corpus):
    def run_stage(name, has_rows):
        rows = [
            *enumerate(EDGE_CASE_TEXTS, 60),
            (None, CLEAN_TEXTS[1]),
            *[(0, random_sentence(0, 100_000))] * 2,
        ]
        extra_columns = {
            column: F.lit("mine")
            for column in ("kept", "document", "text_hash", "spans")
        }
        docs_df = documents(spark, rows if has_rows else []).withColumns(extra_columns)
        return (
            docs_df,
            dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus).toArrow(),
        )

    return run_cases(request, run_stage)


@pytest.mark.parametrize("has_rows", [True, False])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_columns_and_clean_rows_with_edge_case_input(
    runs, name, has_rows
):
    docs_df, result = runs[name, has_rows].result()
    added_columns = (
        ["ids", "starts", "ends", "n_tokens"] if name == "sentencepiece" else []
    )
    assert result.column_names == docs_df.columns + added_columns
    assert ({0, None} <= set(result["doc_id"].to_pylist())) == has_rows
    assert set(result["kept"].to_pylist()) <= {"mine"}
