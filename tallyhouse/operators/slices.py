"""Skew handling: split the ordered rows of hot keys into slices of roughly equal size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup

SLICE = "_slice"
LAST_SLICE = "_last_slice"

# Use several slices per shuffle partition so that hash partitioning balances the load.
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
_BUDGET_PER_DOWNSAMPLING = 128


def slice_budget(df: DataFrame) -> int:
    """Return the maximum number of slices, based on the shuffle partition count, not data size."""
    return SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    budget: int | None = None,
) -> DataFrame:
    """Add a `SLICE` index that increases with `order_by` within a key, and the key's `LAST_SLICE`.

    A slice holds about 1/`budget` of all rows, so a key without skew has only slice 0. `order_by`
    is ascending and should be unique within a key, since ties cannot be split. Slice boundaries
    depend only on row content, so a recomputed partition gets the same slices.
    """
    budget = budget or slice_budget(df)
    # Safe to broadcast: there are fewer than `budget` boundaries in total, regardless of table size.
    boundaries_df = F.broadcast(_cuts(df, keys, order_by, budget))
    sliced_df = lookup(df, boundaries_df, keys).withColumns(
        {
            "_position": F.struct(*order_by),
            "_passed": F.lit(0),
            LAST_SLICE: F.zeroifnull(F.array_size("_cuts")),
        }
    )
    # Binary search for the number of boundaries at or before the row, one projection per step.
    for bit in reversed(range((budget - 1).bit_length())):
        probe_index = f"_passed + {1 << bit}"
        step = F.expr(
            f"if(try_element_at(_cuts, {probe_index}) <= _position, {probe_index}, _passed)"
        )
        sliced_df = sliced_df.withColumn("_passed", step)
    # Exploding a one-element array is a no-op. It stops the optimizer from inlining the steps into
    # one another when the slice is joined or filtered on, which would take exponential time.
    return sliced_df.select(
        *df.columns, F.explode(F.array("_passed")).alias(SLICE), LAST_SLICE
    )


def _cuts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], budget: int
) -> DataFrame:
    """Return the sorted slice boundaries for each hot key.

    Rows are hashed into buckets, and a fixed number of buckets each contribute their lowest-hash
    row. This gives a uniform sample of bounded size in one pass, without a prior count. Larger
    budgets leave more buckets unsampled, so that each task shuffles only a few of its rows.
    """
    columns = [*keys, *order_by]
    sampled_buckets = budget * SAMPLES_PER_SLICE
    total_buckets = sampled_buckets * math.ceil(budget / _BUDGET_PER_DOWNSAMPLING)
    sample_df = (
        df.withColumn("_draw", F.xxhash64(*columns))
        .withColumn("_lot", F.pmod("_draw", F.lit(total_buckets)))
        .groupBy("_lot")
        .agg(*[F.min_by(name, "_draw").alias(name) for name in columns])
    )
    if total_buckets > sampled_buckets:
        sample_df = sample_df.filter(F.col("_lot") < sampled_buckets)
    sort_keys = F.sort_array(F.collect_list(F.struct(*order_by)))
    boundaries = F.expr(
        f"filter(_sample, (cut, i) -> i > 0 AND i % {SAMPLES_PER_SLICE} = 0)"
    )
    return (
        sample_df.groupBy(*keys)
        .agg(sort_keys.alias("_sample"))
        .filter(F.size("_sample") > SAMPLES_PER_SLICE)
        .select(*keys, boundaries.alias("_cuts"))
    )
