"""Single-pass aggregation at multiple grains using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]], **aggregates: Column
) -> DataFrame:
    """Aggregate by each grouping set in `grains` (finest first), labelled in the `grain` column.

    An empty grouping set yields a grand total row even if `df` is empty. Spark would omit that
    row, so an all-null placeholder row is added to the input, which `aggregates` must ignore.
    """
    keys = next(iter(grains.values()))
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(True).alias("_blank")
    )

    def is_grain(columns: Sequence[str]) -> Column:
        bitmask = "".join("0" if key in columns else "1" for key in keys)
        return F.grouping_id() == int(bitmask, 2)

    labels = [F.when(is_grain(columns), label) for label, columns in grains.items()]
    return (
        df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupingSets(list(grains.values()), *keys)
        .agg(
            F.coalesce(*labels).alias("grain"),
            (is_grain([]) | F.bool_or(F.isnull("_blank"))).alias("_wanted"),
            *[value.alias(name) for name, value in aggregates.items()],
        )
        .filter("_wanted")
        .select("grain", *keys, *aggregates)
    )
