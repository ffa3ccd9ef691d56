"""Append trusted batches prepared by an upstream system."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.operators.loading import insert, insert_explicit_ids
from tallyhouse.sources.database import Database
from tallyhouse.sources.schemas import ID

BATCHED_ORDERS = replace(
    catalog.ORDERS.traced_by(source_id=ID, batch_number="int"), rules=()
)


def append_orders(
    database: Database,
    batch: DataFrame,
    as_of: datetime | None = None,
    by_position: bool = False,
) -> DataFrame:
    """Append orders with new ids assigned in `source_id` order, and return the order table.

    Batch columns are matched by name, and missing columns get their defaults. With `by_position`,
    the batch must instead contain all columns except `order_id`, in schema order.
    """
    orders = BATCHED_ORDERS.by_position(batch) if by_position else batch
    with database.change() as change:
        insert(change, BATCHED_ORDERS, orders, number_by=["source_id"], as_of=as_of)
    return database.read(BATCHED_ORDERS.name)


def append_purchases(database: Database, batch: DataFrame) -> DataFrame:
    """Append purchases with explicit ids, unless an id already exists or repeats in the batch.

    Returns the load outcome for each id, and the `next_id` that the table would generate.
    """
    table = catalog.PURCHASES
    with database.change() as change:
        outcomes = insert_explicit_ids(change, table, batch)
    next_id = table.identity.after(database.tables[table.name].last_id)
    return outcomes.withColumn("next_id", F.lit(next_id).cast(ID))
