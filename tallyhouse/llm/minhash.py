"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Signatures follow Li and Li, "C-MinHash: Rigorously Reducing K Permutations to Two" (2021).
Pairs within an LSH bucket are never enumerated. Each member is compared with the bucket's most
central member, which resolves a group of near-duplicates in linear time. If a bucket still spans
several groups, an exact prefix filter finds the remaining edges.
"""

import hashlib
import math
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    KEY_COLUMNS,
    select_keyed_text,
    pack_documents,
    to_utf8,
    join_results,
    with_row_results,
)
from tallyhouse.llm.hashing import combine, rolling_hashes, word_hashes
from tallyhouse.llm.ranges import find_run_starts
from tallyhouse.llm.staging import stage, staged
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup, with_group_aggregates


def near_duplicate_groups(docs: DataFrame, **options) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept` from `find_duplicate_groups` to each row."""
    return join_results(docs, find_duplicate_groups(docs, **options))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one unchanged row per group from `find_duplicate_groups`, even if that row is duplicated."""
    kept_keys = (
        find_duplicate_groups(docs, **options).filter("kept").select(*KEY_COLUMNS)
    )
    kept_docs = lookup(pack_documents(docs), kept_keys, KEY_COLUMNS, "left_semi")
    return kept_docs.dropDuplicates(list(KEY_COLUMNS)).select("document.*")


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    band_rows: int = 5,
    miss_rate: float = 1e-8,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each distinct document.

    Two documents are connected when their sets of `shingle_words`-word shingles, after ASCII
    lowercasing, have a Jaccard similarity of at least `min_percent` percent. A shorter text forms
    one shingle, and a text without words matches nothing. The number of bands, each with
    `band_rows` signature values, is chosen so that a pair exactly at the threshold is missed with
    probability `miss_rate`. More similar pairs are missed far less often.

    `component_id` is the smallest `doc_id` in the connected component, and `kept` flags the
    document with that id. Rows that share an id are each compared using their own text. Rows with
    a null id are included, but are kept only if their group has no non-null id.
    """
    collision_prob = min((min_percent / 100) ** band_rows, 1 - miss_rate)
    minhash = CirculantMinHash(
        math.ceil(math.log(miss_rate, 1 - collision_prob)), band_rows
    )

    def compute_sketch(text: bytes) -> tuple[int, bytes | None, np.ndarray]:
        shingles = hash_shingles(text, shingle_words)
        digest = hashlib.sha256(shingles).digest()[:16] if len(shingles) else None
        return len(shingles), digest, minhash.buckets(shingles)

    texts = select_keyed_text(docs)
    schema = "n_shingles long, digest binary, buckets array<long>"
    with (
        staged(
            with_row_results(texts, compute_sketch, [to_utf8()], schema).drop("text")
        ) as sketches,
        staged(_deduplicate_sets(sketches)) as nodes,
    ):
        roots = _cluster_similar_nodes(nodes, texts, shingle_words, min_percent)
        grouped = _with_group(nodes.select("digest", "node", "first_id"), roots)
        components = with_group_aggregates(
            grouped, ["group"], component_id=F.min("first_id")
        )
        distinct_docs = sketches.select(*KEY_COLUMNS, "n_shingles", "digest").distinct()
        return stage(
            lookup(
                distinct_docs, components.select("digest", "component_id"), ["digest"]
            )
            .select(
                *KEY_COLUMNS,
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
            )
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles."""
    words = word_hashes(text.lower().split())
    if 0 < len(words) < shingle_words:
        words = np.pad(words, (0, shingle_words - len(words)), constant_values=1)
    shingles = np.sort(rolling_hashes(words, shingle_words))
    return shingles[find_run_starts(shingles)]


class CirculantMinHash:
    """Computes MinHash signatures from two permutations of a fixed domain.

    The first permutation shuffles a set's elements. Signature value k is their minimum under the
    second permutation, circularly shifted by k positions, so all hash values for an element form
    one contiguous slice of that permutation.
    """

    DOMAIN_BITS = 20
    _SHINGLES_AT_ONCE = 4096

    def __init__(self, bands: int, band_rows: int, seed: int = 0):
        self._bands = bands
        self._band_rows = band_rows
        self._seed = seed

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty shingle set."""
        initial_permutation, shifted = self._permutations
        positions = initial_permutation[shingles >> np.uint64(64 - self.DOMAIN_BITS)]
        batch_starts = range(0, len(positions), self._SHINGLES_AT_ONCE)
        batch_minima = [
            shifted[positions[i : i + self._SHINGLES_AT_ONCE]].min(axis=0)
            for i in batch_starts
        ]
        return np.min(batch_minima, axis=0)

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or no buckets for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        buckets = np.arange(1, self._bands + 1, dtype=np.uint64)
        for row_values in self.signature(shingles).reshape(self._bands, -1).T:
            buckets = combine(buckets, row_values)
        return buckets.view(np.int64)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self._seed)
        first, second = (rng.permutation(1 << self.DOMAIN_BITS) for _ in range(2))
        signature_length = self._bands * self._band_rows
        wrapped = np.append(second, second[: signature_length - 1]).astype(np.uint32)
        return first.astype(np.int32), sliding_window_view(wrapped, signature_length)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Assign one `node` per distinct shingle set, so exact duplicates are processed only once."""
    representative = F.min(
        F.struct(*KEY_COLUMNS, F.col("n_shingles").alias("size"), "buckets")
    )
    return (
        sketches.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), representative.alias("sample"))
        .select(
            "digest",
            "first_id",
            "sample.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )


def _cluster_similar_nodes(
    nodes: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return the component `root` of every `node` connected to a smaller node by verified edges."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )

    def compute_shingles(text: bytes) -> tuple[np.ndarray]:
        return (hash_shingles(text, shingle_words).view(np.int64),)

    with staged(lookup(node_buckets, shared_buckets, ["bucket"], "inner")) as members:
        candidate_keys = nodes.join(members.select("node").distinct(), "node").select(
            *KEY_COLUMNS, "node"
        )
        candidate_texts = lookup(texts, candidate_keys, KEY_COLUMNS, "inner").select(
            "node", "text"
        )
        shingle_sets = with_row_results(
            candidate_texts.dropDuplicates(["node"]),
            compute_shingles,
            [to_utf8()],
            "shingles array<long>",
        )
        with (
            staged(shingle_sets.drop("text")) as shingle_sets,
            staged(_pair_with_pivots(members)) as pivot_pairs,
        ):
            roots = connected_components(
                _verify_pairs(
                    pivot_pairs.select("pivot", "node"), shingle_sets, min_percent
                )
            )
            remaining_pairs = _find_prefix_filter_pairs(
                shingle_sets.join(_find_unresolved_nodes(pivot_pairs, roots), "node"),
                min_percent,
            )
            return connected_components(
                roots.union(_verify_pairs(remaining_pairs, shingle_sets, min_percent))
            )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each bucket's `pivot`, the member with the largest total bucket size, with the others."""
    with_centrality = with_group_aggregates(
        members, ["node"], centrality=F.sum("crowd")
    )
    pivot = F.max(F.struct("centrality", "node"))["node"]
    pivots = with_centrality.groupBy("bucket").agg(pivot.alias("pivot"))
    return lookup(members.drop("crowd"), pivots, ["bucket"], "inner").filter(
        "node != pivot"
    )


def _find_unresolved_nodes(pivot_pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each `node` and its `group` where a bucket's non-pivot members span several groups."""
    grouped = _with_group(pivot_pairs, roots)
    bucket_flags = grouped.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_mixed")
    )
    members = lookup(grouped, bucket_flags.filter("is_mixed"), ["bucket"], "left_semi")
    return members.select("node", "group").distinct()


def _find_prefix_filter_pairs(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate pairs from different groups that could meet the Jaccard threshold.

    Uses the prefix filter from Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (2008). With shingles sorted by ascending frequency, the overlap of two sets is at
    most the suffix length (`rest`) of either, counted from their first common shingle. This bound
    is checked per group first, so neither a large group nor the sets that narrowly fail to match
    it are joined member by member.
    """
    size, suffix_length = F.col("size"), F.col("rest")
    sized_sets = shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    tokens = sized_sets.select(
        "node", "group", "size", F.explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("node").orderBy("owners", "shingle")
    prefixes = stage(
        with_group_aggregates(tokens, ["shingle"], owners=F.count("*"))
        .withColumn("rest", size + 1 - F.row_number().over(frequency_window))
        .filter((F.col("owners") > 1) & (100 * suffix_length >= min_percent * size))
        .drop("owners")
    )
    # A shorter prefix is sufficient for the smaller set of a pair.
    short_prefixes = prefixes.filter(
        _meets_jaccard_threshold(suffix_length, 2 * size, min_percent)
    ).withColumnsRenamed(
        {name: f"other_{name}" for name in ("node", "group", "size", "rest")}
    )
    join_keys = ["shingle", "other_group", "other_size"]
    group_bounds = short_prefixes.groupBy(*join_keys).agg(
        F.max("other_rest").alias("other_rest")
    )
    can_match = _meets_jaccard_threshold(
        F.least(suffix_length, "other_rest"), size + F.col("other_size"), min_percent
    )
    return (
        lookup(prefixes, group_bounds, ["shingle"], "inner")
        .filter(
            (F.col("group") != F.col("other_group"))
            & (F.col("other_size") <= size)
            & can_match
        )
        .drop("other_rest")
        .join(short_prefixes, join_keys)
        .filter(can_match)
        .select("node", "other_node")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the node `pairs` whose exact Jaccard similarity meets the threshold."""
    endpoints = F.least(*pairs.columns).alias("a"), F.greatest(*pairs.columns).alias(
        "b"
    )
    distinct_pairs = pairs.select(*endpoints).distinct()
    paired_sets = distinct_pairs.join(shingle_sets.toDF("b", "right"), "b").join(
        shingle_sets.toDF("a", "left"), "a"
    )
    overlap = F.size(F.array_intersect("left", "right")).cast("long")
    summed_sizes = F.size("left").cast("long") + F.size("right")
    return stage(
        paired_sets.filter(
            _meets_jaccard_threshold(overlap, summed_sizes, min_percent)
        ).select("a", "b")
    )


def _meets_jaccard_threshold(
    overlap: Column, summed_sizes: Column, min_percent: int
) -> Column:
    """Check `100 * intersection >= min_percent * union` using integer arithmetic."""
    return (100 + min_percent) * overlap >= min_percent * summed_sizes


def _with_group(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = df.join(roots, "node", "left")
    return with_roots.withColumn("group", F.coalesce("root", "node")).drop("root")
