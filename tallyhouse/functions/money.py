"""Exact monetary arithmetic using decimals with a scale of 4, never floating-point types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(19,4)"
TOTAL_TYPE = "decimal(38,4)"


def amount(col: ColumnOrName) -> Column:
    """Cast a price or cost to `AMOUNT_TYPE`, rounding half away from zero.

    Values that are non-finite or overflow 15 integer digits become null, so a single bad row
    cannot fail the job.
    """
    return as_column(col).try_cast(AMOUNT_TYPE)


def total(col: ColumnOrName) -> Column:
    """Cast to `TOTAL_TYPE`, the higher-precision decimal used for sums and balances."""
    return as_column(col).cast(TOTAL_TYPE)


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(col), F.lit(0))


def sum_money(col: ColumnOrName) -> Column:
    """Sum a monetary column as `TOTAL_TYPE`, returning 0 for empty or all-null input."""
    return total(sum_or_zero(col))
