"""Cross-document passage deduplication using a compacted de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so a document is
a walk. Edges shared by multiple documents are compacted into nonbranching paths. A walk that enters
such a path follows it to its end, so one row represents a whole duplicate span, and that span is
verified once against the words at the path's coordinates in the earliest document.
"""

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.anchors import with_candidate_runs
from tallyhouse.llm.documents import (
    KEY_COLUMNS,
    select_keyed_text,
    to_utf8,
    join_results,
    with_row_results,
)
from tallyhouse.llm.hashing import rolling_hashes, word_hashes
from tallyhouse.llm.ranges import coverage_mask, expand_ranges
from tallyhouse.llm.staging import stage, staged
from tallyhouse.operators.joins import lookup, with_group_aggregates

_EDGE_COLUMNS = ("tail", "head")
_MAX_TEXT_LENGTH = 2**31 - 1


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text`, the space-joined words left after deduplication.

    A word is removed if it is part of `window` consecutive words that also occur in an input
    document with a smaller `doc_id`. Repeats within a document and texts shorter than `window`
    words are kept. Rows that share an id are not deduplicated against each other. Null ids cannot
    be ordered, so those rows keep all their words and do not affect other rows.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    texts = select_keyed_text(docs).filter(F.isnotnull("doc_id"))
    unique_texts, duplicate_keys = _split_exact_duplicates(texts)

    with staged(_build_walk_steps(unique_texts, window)) as steps:
        with staged(find_repeated_edges(steps)) as edges:
            paths = stage(compact_paths(edges))
        visits = stage(lookup(steps, paths, _EDGE_COLUMNS, "inner"))
    spans = _get_verified_spans(visits, texts, window).unionByName(
        duplicate_keys.withColumns({"start": F.lit(0), "end": F.lit(_MAX_TEXT_LENGTH)})
    )
    spans_by_doc = spans.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.array("start", "end")).alias("kept_text")
    )

    def remove_spans(text: bytes, bounds: np.ndarray | None) -> tuple[int, int, str]:
        words = kept_words = text.split()
        if bounds is not None and len(words) >= window:
            removal_mask = coverage_mask(
                len(words), bounds[::2], np.minimum(bounds[1::2], len(words))
            )
            kept_words = [
                word
                for word, is_removed in zip(words, removal_mask.tolist())
                if not is_removed
            ]
        return (
            len(words),
            len(words) - len(kept_words),
            b" ".join(kept_words).decode(errors="replace"),
        )

    # The spans reuse the output column name `kept_text` to avoid overwriting another column.
    inputs = [to_utf8(), F.flatten("kept_text")]
    schema = "n_words long, n_removed long, kept_text string"
    return with_row_results(
        join_results(docs, stage(spans_by_doc)), remove_spans, inputs, schema
    )


def find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Return the edges shared by multiple documents, with the smallest `doc_id` as `first_id`.

    Documents are mapped into one 63-bit coordinate space, each starting at an origin hashed from
    its key. An edge's `source` is its minimum coordinate, in the document at `origin`. `entering`
    and `leaving` are checksums of the walks' coordinates before and after the edge. Numeric
    columns let Spark use hash aggregation; a struct would make it sort the steps twice.
    """
    origin = F.shiftright(F.xxhash64(*KEY_COLUMNS), 1)
    coordinate = origin + F.col("position")
    return (
        steps.groupBy(*_EDGE_COLUMNS)
        .agg(
            F.min(origin).alias("origin"),
            F.min(coordinate).alias("source"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.bit_xor(F.xxhash64(coordinate)).alias("entering"),
            F.bit_xor(F.xxhash64(coordinate + 1)).alias("leaving"),
        )
        .filter(F.col("first_id") < F.col("last_id"))
        .drop("last_id")
    )


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first edge of each maximal nonbranching path, with the path's length in `edges`.

    Two edges are merged at a node if the walks leaving one are exactly those entering the other.
    A path's edges are therefore contiguous in their source document, so the next terminal edge in
    that document belongs to the same path.
    """

    def junction_key(node_col: str, checksum_col: str) -> Column:
        return F.col(node_col).bitwiseXOR(F.col(checksum_col)).alias("junction")

    outgoing = edges.select(
        junction_key("tail", "entering"), "origin", "source", "first_id", *_EDGE_COLUMNS
    )
    incoming = edges.select(junction_key("head", "leaving"), "origin", "source")
    junctions = outgoing.join(
        incoming.toDF("junction", "last_origin", "last"), "junction", "full"
    )
    source_window = Window.partitionBy(F.coalesce("origin", "last_origin")).orderBy(
        F.coalesce("source", "last"), F.isnull("source")
    )
    path_length = F.lead("last").over(source_window) - F.col("source") + 1
    return (
        junctions.filter(F.isnull("source") | F.isnull("last"))
        .select(
            *_EDGE_COLUMNS, "source", "first_id", path_length.cast("int").alias("edges")
        )
        .filter(F.isnotnull("edges"))
    )


def _split_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts, each with its smallest id, and the keys of later duplicates.

    Exact duplicates add nothing to the graph. Text is shuffled only for rows where both the id
    and the text are duplicated.
    """
    with staged(
        texts.select(*KEY_COLUMNS, F.unhex(F.sha2("text", 256)).alias("digest"))
    ) as digests:
        key_counts = digests.groupBy(*KEY_COLUMNS, "digest").count()
        with_first_id = with_group_aggregates(
            key_counts, ["digest"], first_id=F.min("doc_id")
        )
        flagged = with_first_id.withColumn(
            "is_later", F.col("doc_id") > F.col("first_id")
        )
        duplicates = stage(
            flagged.filter("is_later OR count > 1").select(*KEY_COLUMNS, "is_later")
        )
    repeated_rows = lookup(
        texts, duplicates.filter("NOT is_later"), KEY_COLUMNS, "left_semi"
    )
    unique_texts = lookup(texts, duplicates, KEY_COLUMNS, "left_anti").unionByName(
        repeated_rows.distinct()
    )
    return unique_texts, duplicates.filter("is_later").select(*KEY_COLUMNS)


def _build_walk_steps(texts: DataFrame, window: int) -> DataFrame:
    """Return the `position`, `tail` and `head` of every window that another document may share."""

    def hash_words(text: bytes) -> np.ndarray:
        return word_hashes(text.split())

    def compute_steps(
        text: bytes, starts: np.ndarray, run_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        nodes = rolling_hashes(hash_words(text), window - 1).view(np.int64)
        positions = expand_ranges(starts, run_lengths)
        return positions.astype(np.int32), nodes[positions], nodes[positions + 1]

    in_multiple_docs = F.min("doc_id") < F.max("doc_id")
    candidates = with_candidate_runs(
        texts, hash_words, window, window // 2, in_multiple_docs
    )
    inputs = [to_utf8(), F.col("starts"), F.col("windows")]
    schema = "position array<int>, tail array<long>, head array<long>"
    step_arrays = with_row_results(candidates, compute_steps, inputs, schema)
    return step_arrays.select(
        *KEY_COLUMNS, F.inline(F.arrays_zip("position", *_EDGE_COLUMNS))
    )


def _get_verified_spans(visits: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return the `start` and `end` of later path visits whose digest matches the first visit's."""
    visit = F.struct(
        F.col("position").alias("start"),
        (F.col("position") + F.col("edges") + window - 1).alias("end"),
        "source",
        (F.col("doc_id") == F.col("first_id")).alias("is_first"),
    )
    visits_by_doc = visits.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(visit).alias("visits")
    )

    def hash_spans(
        text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[list[bytes]]:
        words = text.split()
        spans = zip(starts.tolist(), ends.tolist())
        return (
            [
                hashlib.sha256(b" ".join(words[start:end])).digest()[:16]
                for start, end in spans
            ],
        )

    inputs = [to_utf8(), F.col("visits.start"), F.col("visits.end")]
    digest_arrays = with_row_results(
        lookup(texts, visits_by_doc, KEY_COLUMNS, "inner"),
        hash_spans,
        inputs,
        "spelling array<binary>",
    )
    hashed_visits = stage(
        digest_arrays.select(
            *KEY_COLUMNS, F.inline(F.arrays_zip("visits", "spelling"))
        ).select(*KEY_COLUMNS, "visits.*", "spelling")
    )
    first_visits = (
        hashed_visits.filter("is_first").select("source", "spelling").distinct()
    )
    verified = lookup(
        hashed_visits.filter("NOT is_first"),
        first_visits,
        ["spelling", "source"],
        "left_semi",
    )
    return verified.select(*KEY_COLUMNS, "start", "end")
