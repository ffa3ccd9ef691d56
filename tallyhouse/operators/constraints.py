"""Batch validation of table constraints.

As in SQL, only `Required` rejects nulls: every other rule passes if its condition is null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_one_of, stored_length

REJECT_REASON = "reject_reason"


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint in a job that cannot quarantine them."""


@dataclass(frozen=True)
class Required:
    """The column must not be null. Empty strings are allowed."""

    column: str
    reason: str = "missing"

    def violated(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class MaxLength:
    """The string must have at most `limit` code points, excluding trailing spaces."""

    column: str
    limit: int
    reason: str = "too_long"

    def measured(self) -> Column:
        return stored_length(self.column)

    def violated(self) -> Column:
        return self.measured() > self.limit


@dataclass(frozen=True)
class InRange:
    """The value must be between `low` and `high`, inclusive."""

    column: str
    low: int | Decimal
    high: int | Decimal
    reason: str = "out_of_bounds"

    def measured(self) -> Column:
        return F.col(self.column)

    def violated(self) -> Column:
        return ~self.measured().between(self.low, self.high)


@dataclass(frozen=True)
class OneOf:
    """The string must be one of `values`, ignoring case and trailing spaces."""

    column: str
    values: tuple[str, ...]
    reason: str = "not_listed"

    def violated(self) -> Column:
        return ~is_one_of(self.column, self.values)


@dataclass(frozen=True)
class Positive:
    """The value must be greater than zero."""

    column: str
    reason: str = "not_positive"

    def violated(self) -> Column:
        return F.col(self.column) <= 0


@dataclass(frozen=True)
class Before:
    """The date or timestamp must be strictly earlier than the one in the `later` column."""

    column: str
    later: str
    reason: str = "date_order"

    def violated(self) -> Column:
        return F.col(self.column) >= F.col(self.later)


class ReferentialAction(Enum):
    """The action applied to child rows when their parent is deleted or its key is updated."""

    RESTRICT = auto()
    CASCADE = auto()
    SET_NULL = auto()
    SET_DEFAULT = auto()


@dataclass(frozen=True)
class ForeignKey:
    """The value must exist in the `parent_key` column of the `parent` table."""

    column: str
    parent: str
    parent_key: str
    reason: str = "orphan"
    on_delete: ReferentialAction = ReferentialAction.RESTRICT
    on_update: ReferentialAction = ReferentialAction.CASCADE

    @property
    def _found(self) -> str:
        return f"_parent_{self.column}"

    def look_up(self, df: DataFrame, parent_df: DataFrame) -> DataFrame:
        """Left join the parent key to `df`, adding the column that `violated` requires."""
        parent_keys = parent_df.select(F.col(self.parent_key).alias(self._found))
        return df.join(parent_keys, F.col(self.column) == F.col(self._found), "left")

    def violated(self) -> Column:
        return F.col(self.column).isNotNull() & F.col(self._found).isNull()

    def orphans(self, df: DataFrame, parent_df: DataFrame) -> DataFrame:
        """Return rows whose non-null foreign key has no match in `parent_df`."""
        parent_keys = parent_df.select(F.col(self.parent_key).alias(self.column))
        return df.filter(F.col(self.column).isNotNull()).join(
            parent_keys, self.column, "left_anti"
        )


Rule = Required | MaxLength | InRange | OneOf | Positive | Before | ForeignKey


def required(*columns: str) -> list[Required]:
    """Create a `Required` rule for each column."""
    return [Required(column) for column in columns]


def max_length_rules(**limits: int) -> list[MaxLength]:
    """Create a `MaxLength` rule for each column."""
    return [MaxLength(column, limit) for column, limit in limits.items()]


def validate(
    df: DataFrame, rules: Sequence[Rule], parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Add `reject_reason`: the reason of the first rule a row violates, or null if it is valid.

    `parents` maps table names to the DataFrames referenced by foreign keys.
    """
    joined = df
    for rule in rules:
        if isinstance(rule, ForeignKey):
            joined = rule.look_up(joined, parents[rule.parent])
    reasons = [F.when(rule.violated(), rule.reason) for rule in rules]
    first_reason = F.coalesce(*reasons, F.lit(None).cast("string"))
    return joined.select(*df.columns, first_reason.alias(REJECT_REASON))


def accepted() -> Column:
    """Return a predicate that matches rows that passed validation."""
    return F.col(REJECT_REASON).isNull()


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate values of `key` with their row counts."""
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.filter(F.col(key).isNull() | (F.col("row_count") > 1))


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintViolation` with an example row if `violations` is not empty."""
    example = violations.first()
    if example is not None:
        raise ConstraintViolation(f"{message}, for example {example.asDict()}")
