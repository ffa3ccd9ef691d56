"""Building blocks for column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Inside a lambda, Spark would evaluate it at every use."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling; appending to an array would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset)))

    levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers) + 1)).cast("int"))
    return F.aggregate(levels, numbers.cast("array<int>"), scan_step)
