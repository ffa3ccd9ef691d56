"""Resolve the parent table that a foreign key references in a given set of tables.

In an extract, bookings reference contacts and orders reference customer profiles. Once those are
loaded as clients or customers with new ids, the database records the loaded tables as the parents.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.operators.constraints import ForeignKey, Rule
from tallyhouse.operators.loading import Table
from tallyhouse.sources.database import Change
from tallyhouse.sources.schemas import get_key_column
from tallyhouse.sources.tables import SourceTables, select_declared_columns

_LOADED_TABLE_BY_SOURCE = {
    "contacts": catalog.CLIENTS,
    "customer_profiles": catalog.CUSTOMERS,
}


def mark_parent_loaded(change: Change, declared_parent: str) -> None:
    """Record that foreign keys to `declared_parent` now reference the table loaded from it."""
    change.notes[f"parent for {declared_parent}"] = _LOADED_TABLE_BY_SOURCE[
        declared_parent
    ].name


def resolve_parent(tables: SourceTables, declared_parent: str) -> tuple[str, str]:
    """Return the name and key column of the table that `declared_parent` resolves to."""
    if declared_parent in _LOADED_TABLE_BY_SOURCE and tables.note(
        f"parent for {declared_parent}"
    ):
        return (
            _LOADED_TABLE_BY_SOURCE[declared_parent].name,
            _LOADED_TABLE_BY_SOURCE[declared_parent].identity.column,
        )
    return declared_parent, get_key_column(declared_parent)


def read_parent_table(tables: SourceTables, declared_parent: str) -> DataFrame:
    """Read the resolved parent table, projected to the columns of `declared_parent`."""
    name, key = resolve_parent(tables, declared_parent)
    return select_declared_columns(
        tables[name].withColumn(get_key_column(declared_parent), F.col(key)),
        declared_parent,
    )


def resolve_rule(tables: SourceTables, rule: Rule) -> Rule:
    """Resolve a foreign key's parent against `tables`; return other rules unchanged."""
    if not isinstance(rule, ForeignKey):
        return rule
    name, key = resolve_parent(tables, rule.parent)
    return replace(rule, parent=name, parent_key=key)


def resolve_foreign_keys(tables: SourceTables, table: Table) -> Table:
    """Return the table definition with its foreign keys resolved against `tables`."""
    return replace(table, rules=[resolve_rule(tables, rule) for rule in table.rules])
