"""Queries that apply each text operator to a corpus table, returning one row per input row."""

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import pieces
from tallyhouse.llm.de_bruijn import remove_repeated_passages
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.documents import with_row_results
from tallyhouse.llm.html_text import extract_text
from tallyhouse.llm.kneser_ney import fit_kneser_ney
from tallyhouse.llm.minhash import near_duplicate_groups
from tallyhouse.llm.pii import find_personal_data, fit_span_classifier
from tallyhouse.llm.quality import fit_log_ratios, score_quality
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table stored as `<name>.parquet` in the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the IDs of documents that are labelled high quality and not labelled toxic."""
    labels = read_table(spark, corpus_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def piece_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its IDs and decoded text."""

    def count_and_hash(ids: np.ndarray) -> tuple[int, str]:
        return len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest()

    encoded = pieces.encode(_read_texts(spark, corpus_dir)).select("doc_id", "ids")
    decoded = pieces.decode(encoded).select(
        "doc_id", "ids", _sha256("decoded", "decoded_sha256")
    )
    digests = with_row_results(
        decoded, count_and_hash, [F.col("ids")], "n_tokens long, ids string"
    )
    return digests.select(
        "doc_id", "n_tokens", F.col("ids").alias("ids_sha256"), "decoded_sha256"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(_read_texts(spark, corpus_dir), shingle_words=4).drop(
        "text"
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 90% of the corpus."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    docs = _read_texts(spark, corpus_dir).withColumn("held_out", is_held_out)
    model = fit_kneser_ney(docs.filter(~F.col("held_out")))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to trusted documents, and keep flag."""
    docs = _read_texts(spark, corpus_dir)
    log_ratios = fit_log_ratios(docs, trusted_documents(spark, corpus_dir))
    return score_quality(docs, log_ratios).drop("text")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word passages seen in earlier documents."""
    deduped = remove_repeated_passages(_read_texts(spark, corpus_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text", "kept_sha256")
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of those marked `certain`."""

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(texts, ",")

    def count_spans(kind: str) -> Column:
        matches = F.filter(certain_spans, lambda span: span.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    docs = _read_texts(spark, corpus_dir)
    certain_spans = F.filter("spans", lambda span: span.certain)
    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        _sha256(format_spans(certain_spans), "base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report the best-matching item."""
    benchmark_items = read_table(spark, corpus_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, corpus_dir), benchmark_items).drop(
        "text"
    )


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarise each document after removing 400-byte substrings repeated in the corpus."""
    deduped = remove_repeated_bytes(_read_texts(spark, corpus_dir))
    digest = _sha256("kept_bytes", "kept_sha256")
    return deduped.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).drop("html")


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def _sha256(column: Column | str, alias: str) -> Column:
    return F.sha2(column, 256).alias(alias)
