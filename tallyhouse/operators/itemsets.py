"""Exact frequent itemset mining by pattern growth (Han et al., 2000), one itemset size per pass.

A path represents `weight` baskets containing an itemset (`chosen`) and a prefix (`rest`) of items
that precede it in a fixed item order. Each pass counts the prefix items per itemset, prunes the
infrequent ones, and extends the itemset with each remaining item. Only aggregations and joins are
used, so a popular item's paths are never collected in a single task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

LARGE_BASKET_THRESHOLD = 64


def frequent_itemsets(
    df: DataFrame,
    basket_keys: Sequence[str],
    item_column: str,
    min_count: int,
    wide: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least `min_count` baskets.

    Returns sorted `items`, their `basket_count`, and `support` as a fraction of all baskets.
    """
    line_items = df.select(
        F.struct(*basket_keys).alias("basket"), F.col(item_column).alias("item")
    )
    basket_items = materialize(line_items.distinct())
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    paths = _build_initial_paths(basket_items, basket_sizes, min_count, wide)
    itemset_dfs = []
    while True:
        candidates = paths.select(
            "path", "chosen", "weight", F.posexplode("rest").alias("at", "item")
        )
        counts = candidates.groupBy("chosen", "item").agg(
            F.sum("weight").alias("basket_count")
        )
        itemset_dfs.append(
            materialize(counts.filter(F.col("basket_count") >= min_count))
        )
        frequent = lookup(candidates, itemset_dfs[-1], ["chosen", "item"], "left_semi")
        paths = _stored(
            _extend_paths(
                frequent.groupBy("path", "chosen", "weight").agg(
                    _collect_remaining_items("at")
                )
            )
        )
        if paths.isEmpty():
            break
    return reduce(DataFrame.union, itemset_dfs).select(
        F.sort_array(F.array_append("chosen", F.col("item"))).alias("items"),
        "basket_count",
        (F.col("basket_count") / basket_sizes.agg(F.count("*")).scalar()).alias(
            "support"
        ),
    )


def _build_initial_paths(
    basket_items: DataFrame, basket_sizes: DataFrame, min_count: int, wide: int
) -> DataFrame:
    """Build the paths for 1-itemsets without enumerating all item pairs in large baskets.

    A basket is large if it has more than `wide` items, and an item is `scarce` if it occurs in
    fewer than `min_count` large baskets. A frequent itemset with a scarce item must also occur in
    a small basket, so large baskets are only checked for items that co-occur with it in small
    baskets. Items are ordered by descending frequency, with scarce items last.
    """
    size_flags = basket_sizes.filter(F.col("size") > 1).select(
        "basket", (F.col("size") > wide).alias("wide")
    )
    flagged = lookup(basket_items, size_flags, ["basket"], "inner")
    item_stats = flagged.groupBy("item").agg(
        (F.count_if("wide") < min_count).alias("scarce"),
        (-F.count("*")).alias("rarity"),
    )
    frequent = item_stats.filter(F.col("rarity") <= -min_count)
    ranked = materialize(lookup(flagged, frequent, ["item"], "inner"))

    is_deferred = F.col("wide") & F.col("scarce")
    sorted_items = _collect_remaining_items("scarce", "rarity")
    unit_weight = F.lit(1).cast("bigint").alias("weight")
    baskets = ranked.filter(~is_deferred).groupBy("basket").agg(sorted_items)
    empty_itemset = F.array().cast("array<bigint>").alias("chosen")
    base_paths = _extend_paths(baskets.select(empty_itemset, "rest", unit_weight))

    candidates = (
        ranked.filter(is_deferred)
        .select("basket", F.array("item").alias("chosen"))
        .join(base_paths, "chosen")
        .select("basket", "chosen", F.explode("rest").alias("item"))
        .distinct()
    )
    matches = candidates.join(ranked.filter("wide"), ["basket", "item"]).groupBy(
        "basket", "chosen"
    )
    return _stored(
        base_paths.union(
            matches.agg(sorted_items).select("chosen", "rest", unit_weight)
        )
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend `chosen` with each item in `rest`; the preceding items become the new `rest`."""
    return (
        paths.select("*", F.posexplode("rest").alias("at", "item"))
        .filter(F.col("at") > 0)
        .groupBy(
            F.array_append("chosen", F.col("item")).alias("chosen"),
            F.slice("rest", 1, F.col("at")).alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _collect_remaining_items(*order: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*order, "item")))["item"].alias("rest")


def _stored(paths: DataFrame) -> DataFrame:
    return materialize(paths.withColumn("path", F.monotonically_increasing_id()))
