"""Gapless, deterministic row numbering across a whole table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize


class NumberingResult(NamedTuple):
    """The numbered rows and the last number assigned (None if no row was numbered)."""

    rows: DataFrame
    last: int | None


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    column: str,
    first: int = 1,
    step: int = 1,
    where: Column | None = None,
) -> NumberingResult:
    """Number rows `first`, `first + step`, ... in `order_by` order; rows failing `where` get null.

    Rows are range-partitioned and numbered within each partition. They are then materialized to
    fix the partition boundaries, and each partition is offset by the row counts of the preceding
    ones. If `order_by` is unique, the numbers do not depend on the input partitioning.
    """
    is_skipped = F.lit(False) if where is None else ~where.eqNullSafe(True)
    sort_columns = list(order_by) if where is None else ["_skipped", *order_by]
    partitioned_df = materialize(
        df.withColumn("_skipped", is_skipped)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    stats_df = (
        partitioned_df.filter(~F.col("_skipped"))
        .groupBy("_range")
        .agg(F.min("_row"), F.count("*"))
    )

    offsets: dict[int, int] = {}
    total_rows = 0
    for partition_id, min_row_id, row_count in sorted(
        stats_df.collect()
    ):  # one row per shuffle partition
        offsets[partition_id] = total_rows - min_row_id
        total_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    position = F.col("_row") + F.get(F.expr(f"array({offsets_sql})"), "_range")

    numbered_df = partitioned_df.withColumn(
        column, F.when(~F.col("_skipped"), position * step + first)
    )
    last = first + (total_rows - 1) * step if total_rows else None
    return NumberingResult(numbered_df.drop("_skipped", "_range", "_row"), last)


def join_by_position(
    left_df: DataFrame,
    right_df: DataFrame,
    left_order: Sequence[str],
    right_order: Sequence[str],
    column: str,
) -> DataFrame:
    """Join two tables on row number, stored in `column`, truncating to the shorter table."""
    left = number_rows(left_df, left_order, column)
    right = number_rows(right_df, right_order, column)
    # Filter out the longer table's unmatched rows before the join to avoid shuffling them.
    has_match = F.col(column) <= min(left.last or 0, right.last or 0)
    return left.rows.filter(has_match).join(right.rows.filter(has_match), column)
