"""Rules for merging rows from successive batches into the current row for each key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.mutations import delete_rows
from tallyhouse.operators.ranking import latest_per_key

# Identifies the batch that wrote a row; later batches have higher values.
VERSION = "_version"


@dataclass(frozen=True)
class MergeRule:
    """Merge rows per key by summing the `summed` columns, if any, or else keeping the latest row.

    The latest row has the highest `order` values, with ties going to the most recent batch. It may
    leave the `fixed` columns null to preserve their existing values. If its `removed_by` tombstone
    flag is true, the key is deleted from the table.
    """

    key: Sequence[str]
    order: Sequence[str] = ()
    fixed: Sequence[str] = ()
    summed: Sequence[str] = ()
    removed_by: str | None = None

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge `df` into at most one row per key, keeping the same columns."""
        if self.summed:
            sums = [F.sum(name).alias(name) for name in self.summed]
            return df.groupBy(*self.key).agg(*sums, F.max(VERSION).alias(VERSION))
        latest = latest_per_key(df, self.key, [*self.order, VERSION], self.fixed)
        return self._without_removed(latest)

    def visible(self, df: DataFrame) -> DataFrame:
        """Drop tombstones and merge metadata columns from a table that has one row per key."""
        metadata_columns = [VERSION, self.removed_by] if self.removed_by else [VERSION]
        return self._without_removed(df).drop(*metadata_columns)

    def _without_removed(self, df: DataFrame) -> DataFrame:
        return delete_rows(df, F.col(self.removed_by)) if self.removed_by else df
