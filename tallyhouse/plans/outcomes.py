"""Helpers for building the DataFrames that report job outcomes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import accepted
from tallyhouse.sources.database import Database


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union `tables` by column name, with a leading `table_name`. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def with_stock(
    load_outcome: DataFrame, database: Database, stock_column: str
) -> DataFrame:
    """Add each product's committed stock level to a load outcome; rejected rows get null."""
    stock_levels = database.read("products").select(
        "product_id", F.col("quantity").alias(stock_column)
    )
    joined = load_outcome.join(stock_levels, "product_id", "left")
    return joined.withColumn(stock_column, F.when(accepted(), F.col(stock_column)))
