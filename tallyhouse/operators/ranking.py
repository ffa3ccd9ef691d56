"""Top-N and latest-row selection, reduced on the map side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    static_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by `order_by`, treating null as less than any value.

    `static_columns` are constant per key and are taken from any row where they are not null.
    """
    value_columns = [
        name for name in df.columns if name not in (*keys, *order_by, *static_columns)
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("latest"),
        *[F.max(n).alias(n) for n in static_columns]
    )
    return latest_df.select(*keys, *static_columns, "latest.*").select(df.columns)


def first_rows(df: DataFrame, order_by: str, limit: int | None) -> DataFrame:
    """Return the first `limit` rows ordered by a unique column, or all rows if `limit` is None."""
    return df if limit is None else df.orderBy(order_by).limit(limit)


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows with their rank in `place`, applying the limit before ranking."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("place"), "*")


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows per key with their rank in `place`.

    Spark also applies the limit before the shuffle, so a task sends at most `limit` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)
