"""Product recommendations based on purchases by customers with similar preferences.

Customers are assigned to preference groups and recommended their group's best sellers that they
have not purchased. There is no customer-product or product-product cross join, so the cost stays
proportional to the number of purchases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import latest_per_key, top_rows, top_rows_per_key
from tallyhouse.operators.running import running_count, with_running_measures
from tallyhouse.sources.scratch import materialize

NUM_PREFERENCE_GROUPS = 64
# The group of all customers. Its ranking is the fallback when a preference group's is too short.
_GLOBAL_GROUP_ID = 0
# Number of top ranks per group to broadcast. Affects performance only, not the result.
_HEAD_RANKS = 1024


def get_customer_product_pairs(
    orders: DataFrame, products: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the distinct customer-product pairs in `orders`, for known customers and products."""
    return (
        orders.filter(F.col("product_quantity") > 0)
        .select("customer_id", "product_id")
        .distinct()
        .join(products, "product_id", "left_semi")
        .join(profiles, "customer_id", "left_semi")
    )


def recommend(
    purchases: DataFrame, top_n: int, groups: int = NUM_PREFERENCE_GROUPS
) -> DataFrame:
    """Return each customer's `top_n` products among those purchased only by other customers.

    A product's `score` is its buyer count in the customer's preference group, plus a fraction
    that increases with its overall buyer count.
    """
    purchases = materialize(purchases)
    popularity = materialize(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    customer_groups = materialize(
        _assign_preference_groups(purchases, popularity, groups)
    )
    rankings = materialize(
        _rank_products_by_group(purchases, popularity, customer_groups)
    )
    rank_limits = materialize(_compute_rank_limits(customer_groups, rankings, top_n))

    # A few products dominate purchases and recommendations, so shuffling by product or rank would
    # be skewed. Broadcast the top ranks and use a shuffle join only for customers whose rank limit
    # exceeds them: at most about one customer per `_HEAD_RANKS` purchases.
    top_rankings = F.broadcast(rankings.filter(F.col("rank") <= _HEAD_RANKS))
    within_top_ranks = F.col("reach") <= _HEAD_RANKS
    candidates = (
        _generate_candidates(
            purchases, rank_limits.filter(within_top_ranks), top_rankings, top_n
        )
        .unionByName(
            _generate_candidates(
                purchases, rank_limits.filter(~within_top_ranks), rankings, top_n
            )
        )
        .groupBy("customer_id", "product_id")
        .agg((-F.min("demerit")).alias("score"))
    )
    score_order = [F.desc("score"), F.asc("product_id")]
    recommendations = top_rows_per_key(candidates, ["customer_id"], score_order, top_n)
    return recommendations.select("customer_id", "place", "product_id", "score")


def _assign_preference_groups(
    purchases: DataFrame, popularity: DataFrame, groups: int
) -> DataFrame:
    """Return each customer's preference group (`taste`, null if none) and product count (`owns`).

    Each top seller seeds a group with the customers for whom it is the least popular top seller
    they purchased. Each product then votes for the group in which it is most over-represented,
    and customers are reassigned by a weighted vote of their products.
    """
    seed_products = top_rows(
        popularity, [F.desc("buyers"), F.asc("product_id")], groups
    )
    initial_groups = (
        purchases.join(F.broadcast(seed_products), "product_id")
        .groupBy("customer_id")
        .agg(F.max("place").alias("taste"))
    )
    group_buyer_counts = materialize(
        lookup(purchases, initial_groups, ["customer_id"], "inner")
        .groupBy("taste", "product_id")
        .agg(F.count("*").alias("fans"))
    )
    shares = group_buyer_counts.groupBy("taste").agg(
        (F.sum("fans") / max(purchases.count(), 1)).alias("share")
    )
    expected = F.col("buyers") * F.col("share")
    affinities = (
        lookup(group_buyer_counts.join(popularity, "product_id"), shares, ["taste"])
        .withColumn("excess", (F.col("fans") - expected) / F.sqrt(expected + 1))
        .select("product_id", "excess", "taste")
    )
    votes = materialize(latest_per_key(affinities, ["product_id"], ["excess", "taste"]))
    # Broadcast the top sellers' votes to avoid join skew on these hot keys.
    top_sellers = F.broadcast(seed_products.select("product_id"))
    top_seller_votes = F.broadcast(votes.join(top_sellers, "product_id"))
    vote_totals = (
        lookup(
            purchases.join(top_sellers, "product_id", "left_anti"),
            votes,
            ["product_id"],
        )
        .unionByName(purchases.join(top_seller_votes, "product_id"))
        .groupBy("customer_id", "taste")
        .agg(
            # Use integer weights so that the result does not depend on summation order.
            F.sum(F.floor(1000 * F.log1p(F.greatest("excess", F.lit(0.0))))).alias(
                "votes"
            ),
            F.count("*").alias("owns"),
        )
    )
    return vote_totals.groupBy("customer_id").agg(
        F.max(F.struct("votes", "taste"))["taste"].alias("taste"),
        F.sum("owns").alias("owns"),
    )


def _rank_products_by_group(
    purchases: DataFrame, popularity: DataFrame, customer_groups: DataFrame
) -> DataFrame:
    """Rank the products purchased in each preference group and in the global group."""
    group_counts = (
        purchases.join(
            customer_groups.filter(F.col("taste").isNotNull()), "customer_id"
        )
        .groupBy("taste", "product_id")
        .agg(F.count("*").alias("fans"))
        .join(popularity, "product_id")
    )
    global_counts = popularity.withColumns(
        {"taste": F.lit(_GLOBAL_GROUP_ID), "fans": F.lit(0)}
    )
    negated_score = (1 / (F.col("buyers") + 1) - 1 - F.col("fans")).alias("demerit")
    scored = materialize(
        group_counts.unionByName(global_counts).select(
            "taste", "product_id", negated_score
        )
    )
    return with_running_measures(
        scored, ["taste"], ["demerit", "product_id"], rank=running_count()
    )


def _compute_rank_limits(
    customer_groups: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return the groups to search for each customer and the maximum rank to consider (`reach`).

    Products in a preference group's ranking outscore all others, so the global ranking is only
    used when the group has fewer than `top_n` products that the customer has not purchased.
    """
    ranking_sizes = F.broadcast(
        rankings.groupBy("taste").agg(F.count("*").alias("length"))
    )
    max_rank = F.col("owns") + top_n
    fallback = F.when(F.zeroifnull("length") < max_rank, _GLOBAL_GROUP_ID)
    group_ids = F.array_compact(F.array("taste", fallback))
    return customer_groups.join(ranking_sizes, "taste", "left").select(
        "customer_id", max_rank.alias("reach"), F.explode(group_ids).alias("taste")
    )


def _generate_candidates(
    purchases: DataFrame, rank_limits: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return unpurchased candidate products, including the best `top_n` per customer and group."""
    owned_ranks = purchases.join(rank_limits, "customer_id").join(
        rankings, ["taste", "product_id"]
    )
    return _find_unowned_ranks(rank_limits, owned_ranks, top_n).join(
        rankings, ["taste", "rank"]
    )


def _find_unowned_ranks(
    rank_limits: DataFrame, owned_ranks: DataFrame, top_n: int
) -> DataFrame:
    """Return ranks of unpurchased products, including the first `top_n` per customer and group.

    These are at most `top_n` positions after the start of the ranking or after a purchased
    product, and never exceed the customer's rank limit (`reach`).
    """
    max_rank = F.col("reach")
    anchor_ranks = rank_limits.withColumn("rank", F.lit(0)).unionByName(
        owned_ranks.filter(F.col("rank") <= max_rank).select(
            *rank_limits.columns, "rank"
        )
    )
    candidate_rank = F.explode(
        F.sequence("rank", F.least(F.col("rank") + top_n, max_rank))
    )
    return (
        anchor_ranks.withColumn("nearby", candidate_rank)
        .groupBy("customer_id", "taste", "nearby")
        .agg(F.max("rank").alias("last_mark"))
        .filter(F.col("last_mark") < F.col("nearby"))
        .select("customer_id", "taste", F.col("nearby").alias("rank"))
    )
