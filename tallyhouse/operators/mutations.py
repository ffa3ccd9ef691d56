"""Updates and deletes as DataFrame transformations that return the modified table."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import current_time
from tallyhouse.operators.joins import with_match_flag


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` where `condition` is true, evaluating each against the original row."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.when(condition, value.cast(dtypes[name])).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_by_keys(
    df: DataFrame, keys_df: DataFrame, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` to the rows whose key appears in `keys_df`."""
    flagged_df = with_match_flag(df, keys_df, "_chosen")
    return update_where(flagged_df, F.col("_chosen"), assignments).drop("_chosen")


def update_increment(
    df: DataFrame, column: str, changes_df: DataFrame, key: str, delta: Column
) -> DataFrame:
    """Increment `column` by the total `delta` of the rows in `changes_df` with the same key.

    Deltas are aggregated before the join, so even a hot key joins as a single row.
    """
    net_deltas_df = changes_df.groupBy(key).agg(F.sum(delta).alias("_net"))
    updated_df = df.join(net_deltas_df, key, "left").withColumn(
        column, F.col(column) + F.zeroifnull("_net")
    )
    return updated_df.select(df.columns)


def delete_rows(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Delete rows where `condition` is true (not false or null), or all rows if it is omitted."""
    return df.limit(0) if condition is None else df.filter(~condition.eqNullSafe(True))


def with_computed_columns(
    df: DataFrame, expressions: Mapping[str, str], as_of: datetime | None = None
) -> DataFrame:
    """Add columns from SQL expressions, which can reference `as_of` as `run_time`."""
    computed_columns = {
        name: F.expr(expression) for name, expression in expressions.items()
    }
    return (
        df.withColumn("run_time", current_time(as_of))
        .withColumns(computed_columns)
        .drop("run_time")
    )
