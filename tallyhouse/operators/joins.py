"""Many-to-one joins that handle skewed join keys.

No broadcast hints are used. Spark broadcasts a side that it finds to be small enough, and
otherwise shuffles both sides and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Join `df` to a lookup table with unique keys, using null-safe equality by default.

    Prefer this to a plain join when `lookup_df` was grouped or joined on the same key. A plain join
    would reuse that partitioning, and Spark only splits a skewed join when both sides come
    directly from a shuffle. The null-safe condition partitions differently, forcing that shuffle.

    With `null_safe=False`, null keys never match, and integer keys are cheaper to sort and hash.
    `where` is an additional join condition. In an anti join, `lookup_df` may have duplicate keys.
    """
    aliases = _lookup_aliases(on)
    key_pairs = [(F.col(name), F.col(alias)) for name, alias in aliases.items()]
    conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_match_flag(
    df: DataFrame, keys_df: DataFrame, flag: str, differing_in: str | None = None
) -> DataFrame:
    """Add a `flag` column indicating whether a row's key is in `keys_df` (duplicates allowed).

    The `differing_in` column is excluded from the join key: a match must have a different value
    in it. In that case `keys_df` is not deduplicated, so a `lookup` against it with
    `null_safe=False` reuses the same scan and shuffle. Spark cannot split skewed partitions in
    this join, so use it for ids rather than potential hot keys.
    """
    if differing_in is None:
        distinct_keys = keys_df.dropna().distinct().withColumn(flag, F.lit(True))
        return lookup(df, distinct_keys, keys_df.columns).withColumn(
            flag, F.col(flag).isNotNull()
        )

    aliases = _lookup_aliases(keys_df.columns)
    matches = keys_df.withColumnsRenamed(aliases)
    for name, alias in aliases.items():
        is_equal = F.col(f"row.{name}").outer() == F.col(alias)
        matches = matches.filter(
            ~is_equal if name == differing_in else is_equal & F.isnotnull(alias)
        )
    return df.alias("row").withColumn(flag, matches.exists())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without moving the group to one task, as a window would."""
    aggregated = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return lookup(df, aggregated, keys)


def _lookup_aliases(columns: Sequence[str]) -> dict[str, str]:
    return {name: f"_lookup_{name}" for name in columns}
