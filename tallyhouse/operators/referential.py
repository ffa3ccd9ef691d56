"""Deletes and key updates on parent tables, applying each foreign key's referential action.

Both operations take a mapping of table names to DataFrames and return only the modified tables.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    ReferentialAction,
    ForeignKey,
    Required,
    require_empty,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.loading import Table
from tallyhouse.operators.mutations import update_by_keys


def find_child_tables(
    parent: str, schema: Sequence[Table]
) -> Iterator[tuple[Table, ForeignKey]]:
    """Yield a (table, foreign key) pair for each reference to `parent` in `schema`."""
    for table in schema:
        for fk in table.rules_of(ForeignKey):
            if fk.parent == parent:
                yield table, fk


def filter_deletable_keys(
    tables: Mapping[str, DataFrame],
    schema: Sequence[Table],
    parent: str,
    keys_df: DataFrame,
) -> DataFrame:
    """Return the keys that no child row references through an ON DELETE RESTRICT foreign key."""
    for child, fk in find_child_tables(parent, schema):
        if fk.on_delete is ReferentialAction.RESTRICT:
            keys_df = keys_df.join(
                _get_referenced_keys(tables[child.name], fk), fk.parent_key, "left_anti"
            )
    return keys_df


def delete_parents(
    tables: Mapping[str, DataFrame],
    schema: Sequence[Table],
    parent: str,
    keys_df: DataFrame,
    default_key: int | None = None,
) -> dict[str, DataFrame]:
    """Delete rows of `parent` by key. The keys must be unique and pass `filter_deletable_keys`.

    Child rows are cascade-deleted or have their foreign key set to null or `default_key`. Without
    a `default_key`, the delete fails if it would set a required column to null.
    """
    updated_tables = {
        parent: tables[parent].join(keys_df, keys_df.columns, "left_anti")
    }
    for child, fk in find_child_tables(parent, schema):
        if fk.on_delete is ReferentialAction.RESTRICT:
            continue
        child_df = tables[child.name]
        deleted_keys_df = keys_df.toDF(fk.column)
        if fk.on_delete is ReferentialAction.CASCADE:
            updated_tables[child.name] = lookup(
                child_df, deleted_keys_df, [fk.column], "left_anti"
            )
            continue
        new_key = default_key if fk.on_delete is ReferentialAction.SET_DEFAULT else None
        if new_key is None and Required(fk.column) in child.rules:
            orphaned_df = lookup(child_df, deleted_keys_df, [fk.column], "left_semi")
            require_empty(orphaned_df, f"{child.name} would lose its {fk.column}")
        updated_tables[child.name] = update_by_keys(
            child_df, deleted_keys_df, {fk.column: F.lit(new_key)}
        )
    return updated_tables


def rekey_parents(
    tables: Mapping[str, DataFrame],
    schema: Sequence[Table],
    parent: str,
    key_map_df: DataFrame,
    keep_unmapped: bool = True,
) -> dict[str, DataFrame]:
    """Update the keys of `parent` and cascade the new keys to its child tables.

    `key_map_df` has the parent's key column followed by the new key. The update fails if a
    non-cascading foreign key references a changed key. See `remap_keys` for `keep_unmapped`.
    """
    old_column, new_column = key_map_df.columns
    updated_tables = {parent: remap_keys(tables[parent], old_column, key_map_df)}
    for child, fk in find_child_tables(parent, schema):
        if fk.on_update is ReferentialAction.CASCADE:
            updated_tables[child.name] = remap_keys(
                tables[child.name], fk.column, key_map_df, keep_unmapped
            )
        else:
            changed_keys_df = key_map_df.filter(F.col(old_column) != F.col(new_column))
            referenced_df = changed_keys_df.join(
                _get_referenced_keys(tables[child.name], fk), old_column, "left_semi"
            )
            require_empty(
                referenced_df, f"{child.name} holds keys of {parent} that would change"
            )
    return updated_tables


def remap_keys(
    df: DataFrame, column: str, key_map_df: DataFrame, keep_unmapped: bool = True
) -> DataFrame:
    """Remap `column` using (old, new) key pairs, applying all replacements simultaneously.

    Unmapped values are kept, or set to null if `keep_unmapped` is False. Use the latter for a
    full renumbering, where a stale id could end up referencing an unrelated row.
    """
    mapped_df = lookup(df, key_map_df.toDF(column, "_new_key"), [column])
    value = F.coalesce("_new_key", column) if keep_unmapped else F.col("_new_key")
    return mapped_df.withColumn(column, value).drop("_new_key")


def _get_referenced_keys(child_df: DataFrame, fk: ForeignKey) -> DataFrame:
    return child_df.select(F.col(fk.column).alias(fk.parent_key)).distinct()
