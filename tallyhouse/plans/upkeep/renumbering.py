"""Assign new, gapless ids to a table and cascade them to every table that references it.

Orphaned foreign keys are set to null so that they cannot match a new id by accident. The mapping
from old to new ids is also committed, as `renumbered_<table>`, for systems that still use old ids.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.referential import find_child_tables, rekey_parents
from tallyhouse.plans.outcomes import union_tables
from tallyhouse.plans.parents import resolve_foreign_keys, resolve_parent
from tallyhouse.sources.database import Database
from tallyhouse.sources.schemas import get_key_column
from tallyhouse.sources.tables import SourceDir, SourceTables


def renumber_products_cascade(
    spark: SparkSession, source_dir: SourceDir, target_dir: str | None = None
) -> DataFrame:
    """Renumber products from 1 in name order, cascading to orders and purchases."""
    source = SourceTables(spark, source_dir, all_columns=True)
    database = Database(spark, target_dir)
    return _renumber(source, database, "products", "product_name")


def renumber_customers_cascade(
    spark: SparkSession, source_dir: SourceDir, target_dir: str | None = None
) -> DataFrame:
    """Renumber customers from 1 by sign-up date, nulls first, cascading to orders and addresses."""
    source = SourceTables(spark, source_dir, all_columns=True)
    database = Database(spark, target_dir)
    return _renumber(source, database, "customer_profiles", "sign_up_date")


def _renumber(
    source: SourceTables, database: Database, declared_parent: str, sort_by: str
) -> DataFrame:
    """Commit the renumbered tables and return the old and new id for each of their rows."""
    parent, key = resolve_parent(source, declared_parent)
    shop_schema = [resolve_foreign_keys(source, table) for table in catalog.SHOP]
    old_key, new_key = f"old_{key}", f"new_{key}"
    rekey_columns = {parent: key} | {
        child.name: fk.column for child, fk in find_child_tables(parent, shop_schema)
    }
    tables = {name: source.once(name) for name in rekey_columns}
    numbered = number_rows(tables[parent].select(sort_by, key), [sort_by, key], new_key)
    key_map = numbered.rows.select(key, new_key)
    with database.change() as change:
        rekeyed = rekey_parents(
            tables, shop_schema, parent, key_map, keep_unmapped=False
        )
        change.replace_all(
            {**rekeyed, f"renumbered_{parent}": key_map.toDF(old_key, new_key)}
        )
        change.raise_last_id(parent, numbered.last)

    primary_keys = {
        name: key if name == parent else get_key_column(name) for name in rekey_columns
    }
    old_ids_by_table = {
        name: source[name].select(primary_keys[name], column).toDF("row_id", old_key)
        for name, column in rekey_columns.items()
    }
    return (
        union_tables(old_ids_by_table)
        .distinct()
        .join(database.read(f"renumbered_{parent}"), old_key, "left")
        .select("table_name", "row_id", old_key, new_key)
    )
