"""Deduplication and checksums for feeds with at-least-once delivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(feed: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deduplicate `feed` to one row per `key`, keeping the key and `columns` (all by default).

    Redelivered rows are exact duplicates, so `distinct` is sufficient. Projecting first keeps the
    shuffle small, and filters on the selected columns are still pushed down to the scan.
    """
    return (feed.select(key, *columns) if columns else feed).distinct()


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the values of `columns` together with their null indicators."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def content_checksum(df: DataFrame) -> tuple[int, int]:
    """Return the row count and hash sum. Duplicates count; order and partitioning do not."""
    hash_sum = F.zeroifnull(F.sum(row_hash(df.columns).cast("decimal(38,0)")))
    row_count, checksum = df.agg(F.count("*"), hash_sum).first()
    return row_count, int(checksum)
