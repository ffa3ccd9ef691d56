"""Ordered window functions for skewed keys.

A standard window sends all rows of a key to one task. Here a hot key is split into slices, the
window runs within each slice, and values from other slices come from a summary with one row per
slice. The results are identical to those of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.slices import LAST_SLICE, SLICE, with_slices


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into steps so that it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add `measures` per key in ascending `order_by` order, which must be unique within a key.

    With no keys, the window spans the whole table. The key and sort columns are scanned once for
    sampling, then all columns of `df` once for the shuffle, so pass only the required columns.
    """
    if not keys:
        # Always 0, but not a literal, which would turn the hash joins below into nested loop joins.
        keyed_df = df.withColumn("_whole", F.pmod(F.hash(*order_by), F.lit(1)))
        return with_running_measures(keyed_df, ["_whole"], order_by, **measures).drop(
            "_whole"
        )

    # Repartition explicitly: input partitioned by the keys alone would already satisfy the window.
    sliced_df = _repartition_for_reuse(with_slices(df, keys, order_by), [*keys, SLICE])
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(SLICE)
    sort_key = F.struct(*order_by)

    local_exprs = {}
    summary_exprs = []
    carry_exprs = []
    result_exprs = {}
    for name, measure in measures.items():
        local_exprs[f"_local_{name}"] = measure.within_slice(slice_window)
        summary_exprs.append(measure.summarize_slice(sort_key).alias(name))
        carry_exprs.append(
            measure.across_slices(F.col(name), key_window).alias(f"_carry_{name}")
        )
        result_exprs[name] = measure.combine(
            F.col(f"_local_{name}"), F.col(f"_carry_{name}")
        )

    # One row per slice of each hot key: at most twice the slice budget.
    carry_df = (
        sliced_df.filter(F.col(LAST_SLICE) > 0)
        .groupBy(*keys, SLICE)
        .agg(*summary_exprs)
        .select(*keys, SLICE, *carry_exprs)
    )
    joined_df = lookup(
        sliced_df.withColumns(local_exprs), F.broadcast(carry_df), [*keys, SLICE]
    )
    return joined_df.select(
        *df.columns, *[value.alias(name) for name, value in result_exprs.items()]
    )


def asof_join(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    row_order: Sequence[str],
    history_order: Sequence[str],
    column: str,
) -> DataFrame:
    """Add the key's latest `history_df` row at or before each row's time as the struct `column`.

    Each ordering is a time column followed by a tiebreaker id. The two tables are unioned into one
    timeline per key, so the cost scales with the sum of their sizes rather than the product.
    """

    def to_timeline(
        source_df: DataFrame, order_by: Sequence[str], side: int, struct_name: str
    ) -> DataFrame:
        time_column, tiebreaker = order_by
        return source_df.select(
            key,
            F.col(time_column).alias("_time"),
            F.lit(side).alias("_side"),
            F.col(tiebreaker).alias("_tie"),
            F.struct("*").alias(struct_name),
        )

    timeline_df = to_timeline(history_df, history_order, 0, "_entry").unionByName(
        to_timeline(df, row_order, 1, "_row"), allowMissingColumns=True
    )
    matched_df = with_running_measures(
        timeline_df, [key], ["_time", "_side", "_tie"], _match=last_non_null("_entry")
    )
    return matched_df.filter(F.col("_side") == 1).select(
        "_row.*", F.col("_match").alias(column)
    )


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative sum through the current row, treating nulls as zero."""
    return WindowMeasure(
        lambda window: F.sum(value).over(_frame_through_current_row(window)),
        lambda sort_key: F.sum(value),
        lambda sums, window: F.sum(sums).over(_frame_before_current_row(window)),
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def running_count(condition: Column | None = None) -> WindowMeasure:
    """Count rows through the current row, optionally only those matching `condition`."""
    return running_sum(F.lit(1) if condition is None else condition.cast("int"))


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Compute the maximum over the preceding rows; null for the first row."""
    return WindowMeasure(
        lambda window: F.max(value).over(_frame_before_current_row(window)),
        lambda sort_key: F.max(value),
        lambda maxima, window: F.max(maxima).over(_frame_before_current_row(window)),
        F.greatest,
    )


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Forward-fill with the last non-null value up to and including the current row."""
    return WindowMeasure(
        lambda window: F.last(value, ignorenulls=True).over(
            _frame_through_current_row(window)
        ),
        lambda sort_key: F.max_by(
            value, F.when(as_column(value).isNotNull(), sort_key)
        ),
        lambda last_values, window: F.last(last_values, ignorenulls=True).over(
            _frame_before_current_row(window)
        ),
        F.coalesce,
    )


def lag_value(value: ColumnOrName) -> WindowMeasure:
    """Get the value from the previous row; null for the first row."""
    return _offset_measure(value, F.lag, F.max_by)


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """Get the value from the next row; null for the last row."""
    return _offset_measure(value, F.lead, F.min_by)


def _offset_measure(
    value: ColumnOrName, offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    # Wrap in a struct to distinguish a null value from having no adjacent row in this slice.
    wrapped = F.struct(as_column(value).alias("value"))
    return WindowMeasure(
        lambda window: offset_fn(wrapped).over(window),
        lambda sort_key: boundary_fn(wrapped, sort_key),
        lambda boundary_values, window: offset_fn(boundary_values).over(window),
        lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` by `keys` so that all downstream query branches reuse one shuffle.

    Spark reuses a shuffle only if no branch pushes its own filters or column pruning below it.
    A predicate that depends on the partition id and references every column blocks that pushdown.
    Its first operand is always true, so the hash is never evaluated. Spark does not reuse shuffles
    over a cached table, so in that case each branch runs its own identical shuffle.
    """
    pushdown_barrier = (F.spark_partition_id() >= 0) | (F.hash("*") == 0)
    return df.repartition(*keys).filter(pushdown_barrier)


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
