"""Detect benchmark contamination in documents using SimHash over item-sized windows.

Shingles are weighted by inverse document frequency (IDF) across the items; those in no item have
zero weight. A window's fingerprint (Charikar, 2002) is looked up by multi-index hashing (Norouzi
et al., 2012): two fingerprints within the Hamming radius differ by at most a quarter of it in at
least one of their four blocks, so no such pair is missed. Candidates are then verified by shingle
overlap. Everything runs in the JVM.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    KEY_COLUMNS,
    select_keyed_text,
    pack_documents,
    text_or_empty,
    join_results,
)
from tallyhouse.llm.expressions import let, total
from tallyhouse.llm.staging import stage
from tallyhouse.operators.joins import lookup

_BLOCKS, _BLOCK_BITS = 4, 16

# Weights are stored as integer thousandths so that sums do not depend on summation order.
_WEIGHT_SCALE = 1000

# Benchmark shingles are broadcast up to this many entries; larger sets use a shuffle join.
MAX_BROADCAST_ENTRIES = 1_000_000

_ITEM_KEY_COLUMNS = ("item_id", "item_hash")
_SIZE_COLUMNS = ("width", "span")


def flag_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Add `contaminated`, the match count `n_items`, and the `best_item` with its `similarity`.

    Ties are broken by the smallest item id. Clean documents, including null or empty ones, have a
    null `best_item` and zero similarity. `options` are passed to `find_leaks`.
    """
    best_match = F.min(F.struct((-F.col("similarity")).alias("rank"), "item_id"))
    leaks_by_doc = find_leaks(docs, items, **options).groupBy(*KEY_COLUMNS)
    leak_summary = leaks_by_doc.agg(
        F.lit(True).alias("contaminated"),
        F.count("*").alias("n_items"),
        best_match["item_id"].alias("best_item"),
        F.max("similarity").alias("similarity"),
    )
    return join_results(docs, stage(leak_summary)).withColumns(
        {
            "contaminated": F.isnotnull("contaminated"),
            "n_items": F.zeroifnull("n_items"),
            "similarity": F.zeroifnull("similarity"),
        }
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_leaks` finds no match."""
    contaminated_keys = stage(
        find_leaks(docs, items, **options).select(*KEY_COLUMNS).distinct()
    )
    return lookup(
        pack_documents(docs), contaminated_keys, KEY_COLUMNS, "left_anti"
    ).select("document.*")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 15,
) -> DataFrame:
    """Return the best window's `similarity` per document and matching item (`item_id`, `text`).

    Words are case-insensitive runs of letters and digits. Similarity is the fraction of the item's
    shingle weight present in the window. At 0.8, fingerprints differ in 9 of 64 bits on average,
    and 98% fall within the default `radius`; a verbatim match always does. `start` is the position
    of the window's first word, with ties broken by the earliest. An item shorter than a shingle
    must match in full, and one without words never matches. Duplicate rows count once, and ids may
    be null.
    """
    profiles = stage(_build_item_profiles(items, shingle_words))
    max_spans = dict(
        profiles.groupBy("width").agg(F.max("span")).collect()
    )  # one row per width
    texts = select_keyed_text(docs).select(*KEY_COLUMNS, _tokenize().alias("words"))
    texts_with_width = texts.withColumn(
        "width", F.explode(F.lit(list(max_spans)).cast("array<int>"))
    )
    hits = _explode_shingles(texts_with_width).join(
        _build_vocabulary(profiles, min_similarity), "shingle"
    )
    windows = stage(_build_candidate_windows(hits, max(max_spans.values(), default=1)))

    candidates = join_within_hamming_radius(
        windows,
        profiles.select(*_ITEM_KEY_COLUMNS, *_SIZE_COLUMNS, "fingerprint"),
        radius,
    )
    item_features = profiles.select(
        *_ITEM_KEY_COLUMNS, F.col("features").alias("item_features"), "weight"
    )
    overlap = total(F.array_intersect("features", "item_features")["weight"])
    return (
        lookup(candidates, item_features, _ITEM_KEY_COLUMNS, "inner")
        .withColumn("similarity", overlap / F.col("weight"))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy(*KEY_COLUMNS, "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"),
        )
    )


def simhash(features: Column) -> Column:
    """Compute the 64-bit SimHash fingerprint of an array of (`shingle` hash, `weight`) structs."""

    def bit_value(features: Column, bit: Column) -> Column:
        signed_weights = F.transform(
            features, lambda f: f.weight * (2 * F.getbit(f.shingle, bit) - 1)
        )
        return F.call_function(
            "shiftleft", (total(signed_weights) > 0).cast("long"), bit
        )

    bits = F.sequence(F.lit(0), F.lit(63))
    zero = F.lit(0).cast("long")
    return let(
        features,
        lambda values: F.aggregate(
            bits, zero, lambda acc, bit: acc.bitwiseOR(bit_value(values, bit))
        ),
    )


def join_within_hamming_radius(
    probes: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join rows whose `fingerprint` differs in at most `radius` bits, returning each pair once.

    All other columns common to both DataFrames are used as equi-join keys.
    """
    join_keys = [
        name
        for name in probes.columns
        if name in indexed.columns and name != "fingerprint"
    ]
    block_radius = radius // _BLOCKS
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(block_radius + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    ]

    def split_blocks(fingerprint: Column) -> Column:
        shifted = [
            F.shiftrightunsigned(fingerprint, n * _BLOCK_BITS) for n in range(_BLOCKS)
        ]
        return F.array(*[bits.bitwiseAND((1 << _BLOCK_BITS) - 1) for bits in shifted])

    def explode_blocks(df: DataFrame) -> DataFrame:
        return df.select(
            "*", F.posexplode(split_blocks(F.col("fingerprint"))).alias("block", "bits")
        )

    index = (
        explode_blocks(indexed)
        .withColumn(
            "flip", F.explode(F.expr(f"array({', '.join(map(str, flip_masks))})"))
        )
        .withColumn("bits", F.col("bits").bitwiseXOR(F.col("flip")))
        .withColumnRenamed("fingerprint", "indexed")
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("indexed"))
    block_matches = F.transform(
        split_blocks(diff_bits), lambda bits: F.bit_count(bits) <= block_radius
    )
    # Force a sort-merge join: Spark sizes the index before the explode and would broadcast it.
    return (
        explode_blocks(probes)
        .join(index.hint("merge"), ["bits", "block", *join_keys])
        .filter(F.bit_count(diff_bits) <= radius)
        .filter(F.array_position(block_matches, True) == F.col("block") + 1)
        .drop("bits", "block", "flip", "indexed")
    )


def _tokenize() -> Column:
    """Split text into uppercase words. Uppercasing also equates forms such as sharp s and SS."""
    return F.regexp_extract_all(F.upper(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode `words` into shingles of `width` words, each with a `position` and `shingle` hash."""
    exploded = df.select("*", F.posexplode_outer("words").alias("position", "word"))
    shingle_starts = exploded.filter(
        F.col("position") + F.col("width") <= F.size("words")
    )
    shingle = F.xxhash64(F.slice("words", F.col("position") + 1, "width"))
    return shingle_starts.withColumn("shingle", shingle).drop("words", "word")


def _build_item_profiles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each item's weighted `features`, total `weight`, `fingerprint` and size.

    `width` is the number of words per shingle; `span` is the shingle count of an item-sized window.
    """
    tokenized = (
        items.select("item_id", _tokenize().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
    )
    width = F.least(F.size("words"), F.lit(shingle_words))
    items_with_size = tokenized.withColumns(
        {
            "item_hash": F.xxhash64("words"),
            "width": width,
            "span": F.size("words") - width + 1,
        }
    )
    shingles = _explode_shingles(items_with_size).drop("position").distinct()
    idf = F.log1p(F.lit(tokenized.count()) / F.count("*"))
    weights = shingles.groupBy("shingle").agg(
        F.ceil(_WEIGHT_SCALE * idf).alias("weight")
    )
    return (
        lookup(shingles, weights, ["shingle"], "inner")
        .groupBy(*_ITEM_KEY_COLUMNS, *_SIZE_COLUMNS)
        .agg(
            F.collect_list(F.struct("shingle", "weight")).alias("features"),
            F.sum("weight").alias("weight"),
        )
        .withColumn("fingerprint", simhash(F.col("features")))
    )


def _build_vocabulary(profiles: DataFrame, min_similarity: float) -> DataFrame:
    """Return each shingle's `weight` and its items' `sizes` (`span` and minimum weight `needed`)."""
    min_weight = F.floor(F.col("weight") * min_similarity).alias("needed")
    vocabulary = stage(
        profiles.select("span", min_weight, F.inline("features"))
        .groupBy("shingle", "weight", "span")
        .agg(F.min("needed").alias("needed"))
        .groupBy("shingle", "weight")
        .agg(F.collect_list(F.struct("span", "needed")).alias("sizes"))
    )
    [n_entries] = vocabulary.agg(F.zeroifnull(F.sum(F.size("sizes")))).first()
    return F.broadcast(vocabulary) if n_entries <= MAX_BROADCAST_ENTRIES else vocabulary


def _build_candidate_windows(hits: DataFrame, max_span: int) -> DataFrame:
    """Return the `features` and `fingerprint` of item-sized windows that meet the minimum weight.

    Windows start only at weighted shingles. No match is lost, because advancing a window to the
    first shingle it shares with an item preserves their overlap. Hits are grouped in overlapping
    chunks to bound the group size, even for a text that quotes the whole benchmark.
    """
    chunk_size = 4 * max_span
    position = F.col("position")
    chunk_ids = F.sequence(
        F.floor((position - max_span) / chunk_size), F.floor(position / chunk_size)
    )
    hit = F.struct(position, F.struct("shingle", "weight").alias("feature"), "sizes")
    starts = (
        hits.withColumn("stretch", F.explode(chunk_ids))
        .groupBy(*KEY_COLUMNS, "width", "stretch")
        .agg(F.array_sort(F.collect_set(hit)).alias("hits"))
        .select("*", F.posexplode("hits").alias("index", "first"))
        .filter(F.floor(F.col("first.position") / chunk_size) == F.col("stretch"))
    )
    windows = starts.select(
        "*", F.col("first.position").alias("start"), F.inline("first.sizes")
    )
    window_hits = F.filter(
        F.slice("hits", F.col("index") + 1, "span"),
        lambda hit: hit.position < F.col("start") + F.col("span"),
    )
    return (
        windows.withColumn("features", F.array_distinct(window_hits["feature"]))
        .filter(total(F.col("features.weight")) >= F.col("needed"))
        .select(
            *KEY_COLUMNS,
            *_SIZE_COLUMNS,
            "start",
            "features",
            simhash(F.col("features")).alias("fingerprint"),
        )
    )
