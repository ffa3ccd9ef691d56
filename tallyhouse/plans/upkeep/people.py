"""Delete or merge customer and client records, and propagate the changes to referencing rows."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.hotel import clients
from tallyhouse.operators.constraints import require_empty
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.loading import get_max_id, last_used_id
from tallyhouse.operators.referential import (
    find_child_tables,
    delete_parents,
    remap_keys,
)
from tallyhouse.plans.outcomes import union_tables
from tallyhouse.plans.parents import (
    resolve_foreign_keys,
    resolve_parent,
    read_parent_table,
)
from tallyhouse.shop import customers
from tallyhouse.sources.database import Database
from tallyhouse.sources.schemas import get_key_column
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import SourceDir, SourceTables

PLACEHOLDER_NAME = "Deleted"
# Maps duplicate ids to surviving ids from the latest merge, for systems that still use old ids.
MERGED_CONTACTS = "merged_contacts"


def delete_customers_cascade(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    cutoff: datetime = datetime(2023, 1, 28),
) -> DataFrame:
    """Delete the customers inactive since `cutoff`, cascading to their orders.

    Their addresses are kept with a null `customer_id`. Returns the row count per customer id in
    each of the three tables after the delete.
    """
    source = SourceTables(spark, source_dir, all_columns=True)
    database = Database(spark, target_dir)
    parent, _ = resolve_parent(source, "customer_profiles")
    shop_schema = [resolve_foreign_keys(source, table) for table in catalog.SHOP]
    table_names = (parent, "shop_orders", "customer_addresses")
    tables = {name: source.once(name) for name in table_names}
    keys_to_delete = materialize(
        customers.find_lapsed_customers(tables[parent], source["shop_orders"], cutoff)
    )
    with database.change() as change:
        change.replace_all(delete_parents(tables, shop_schema, parent, keys_to_delete))
    customer_ids = union_tables(
        {name: database.read(name).select("customer_id") for name in table_names}
    )
    return customer_ids.groupBy("table_name", "customer_id").agg(
        F.count("*").alias("row_count")
    )


def delete_clients_keep_history(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    cutoff: datetime = datetime(2023, 7, 1),
) -> DataFrame:
    """Delete the clients who last booked before `cutoff`, keeping their bookings and payments.

    The bookings are reassigned to a new placeholder contact, and the payments' `client_id` is set
    to null. Returns the client id of every row in the three tables after the delete.
    """
    source = SourceTables(spark, source_dir, all_columns=True)
    database = Database(spark, target_dir)
    parent, key = resolve_parent(source, "contacts")
    parent_table = (
        catalog.CONTACTS if parent == catalog.CONTACTS.name else catalog.CLIENTS
    )
    hotel_schema = [resolve_foreign_keys(source, table) for table in catalog.HOTEL]
    references = _get_client_references(parent, key)
    step = f"delete clients before {cutoff.isoformat()}"
    if not database.has_run(step):
        tables = {name: source.once(name) for name in references}
        inactive_clients = clients.find_inactive_clients(
            read_parent_table(source, "contacts"), tables["bookings"], cutoff
        )
        keys_to_delete = materialize(inactive_clients.toDF(key))
        with database.change(step) as change:
            max_ids = [
                get_max_id(tables[parent], key),
                last_used_id(change, parent_table),
            ]
            placeholder_id = parent_table.identity.after(
                max((n for n in max_ids if n is not None), default=None)
            )
            placeholder_values = dict(
                first_name=PLACEHOLDER_NAME, last_name=PLACEHOLDER_NAME, phone_number=""
            )
            change.replace_all(
                delete_parents(
                    tables, hotel_schema, parent, keys_to_delete, placeholder_id
                )
            )
            change.append(
                parent,
                parent_table.single_row(
                    spark, **{key: placeholder_id}, **placeholder_values
                ),
            )
            change.raise_last_id(parent, placeholder_id)
            for child, fk in find_child_tables(parent, hotel_schema):
                referenced_ids = change.read(child.name).select(fk.column).distinct()
                dangling_ids = referenced_ids.join(
                    keys_to_delete.toDF(fk.column), fk.column, "left_semi"
                )
                require_empty(
                    dangling_ids, f"{child.name} still points at a deleted client"
                )
    return _collect_referenced_ids(database.read, references, "client_id")


def merge_duplicate_clients(
    spark: SparkSession, source_dir: SourceDir, target_dir: str | None = None
) -> DataFrame:
    """Merge duplicate clients into their first registration and list every remapped row."""
    source = SourceTables(spark, source_dir, all_columns=True)
    database = Database(spark, target_dir)
    parent, key = resolve_parent(source, "contacts")
    references = _get_client_references(parent, key)
    if parent == catalog.CONTACTS.name:
        references["customer_profiles"] = ("customer_id", "contact_id")
    with database.change() as change:
        change.replace(
            MERGED_CONTACTS,
            clients.map_duplicate_contact_ids(read_parent_table(source, "contacts")),
        )
        key_map = change.read(MERGED_CONTACTS)
        is_duplicate = F.col(key) == F.col("old_id")
        change.replace(parent, source[parent].join(key_map, is_duplicate, "left_anti"))
        for name, (_, column) in references.items():
            if name != parent:
                change.replace(name, remap_keys(source.once(name), column, key_map))
    return lookup(
        _collect_referenced_ids(source.get, references, "old_id").distinct(),
        key_map,
        ["old_id"],
        "inner",
    )


def _get_client_references(parent: str, key: str) -> dict[str, tuple[str, str]]:
    """Map each hotel table that holds a client id to its (primary key, client id) columns."""
    children = {
        name: (get_key_column(name), "client_id")
        for name in ("bookings", "booking_payments")
    }
    return {parent: (key, key), **children}


def _collect_referenced_ids(
    read_table: Callable[[str], DataFrame],
    references: dict[str, tuple[str, str]],
    alias: str,
) -> DataFrame:
    return union_tables(
        {
            name: read_table(name).select(*columns).toDF("row_id", alias)
            for name, columns in references.items()
        }
    )
