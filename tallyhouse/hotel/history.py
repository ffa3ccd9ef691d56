"""Booking updates and version history.

Each update is a full after-image of the four updatable columns, so a null means "set to null", not
"unchanged". Updates are ordered by event time (`updated_at`), even if they arrive late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import amount
from tallyhouse.hotel.pricing import with_cost
from tallyhouse.operators.feeds import once
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.running import (
    asof_join,
    lead_value,
    lag_value,
    running_count,
    with_running_measures,
)
from tallyhouse.sources.scratch import materialize

UPDATABLE_COLUMNS = ("room_id", "client_id", "entry_date", "exit_date")
UPDATE_ORDER = ("updated_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each booking."""
    return latest_per_key(updates, ["booking_id"], UPDATE_ORDER)


def merge_updates(
    bookings: DataFrame, updates: DataFrame, applied_updates: DataFrame
) -> DataFrame:
    """Merge `updates` into bookings, skipping any superseded by a newer row in `applied_updates`.

    Previously applied updates are not reapplied, as that would overwrite later changes.
    """
    candidate_updates = updates.withColumn("is_new", F.lit(True)).unionByName(
        applied_updates.select("booking_id", *UPDATE_ORDER), allowMissingColumns=True
    )
    updates_to_apply = get_latest_updates(candidate_updates).filter("is_new")
    changes = updates_to_apply.select(
        "booking_id", F.struct(*UPDATABLE_COLUMNS).alias("update")
    )
    return _apply_update(bookings.join(changes, "booking_id", "left")).select(
        bookings.columns
    )


def build_version_history(bookings: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of bookings, with a validity period for each version.

    Version 1 is the stored row. No-op updates do not create a new version.
    """
    state = F.struct(*UPDATABLE_COLUMNS)
    lagged_updates = with_running_measures(
        once(updates, "update_id"),
        ["booking_id"],
        UPDATE_ORDER,
        before=lag_value(state),
    )
    changes = materialize(
        lagged_updates.join(
            bookings.select("booking_id", state.alias("stored")), "booking_id"
        )
        .filter(~state.eqNullSafe(F.coalesce("before", "stored")))
        .select(
            "booking_id",
            "update_id",
            *UPDATABLE_COLUMNS,
            F.col("updated_at").alias("valid_from"),
        )
    )
    later_versions = with_running_measures(
        changes,
        ["booking_id"],
        ["valid_from", "update_id"],
        changes_so_far=running_count(),
        valid_to=lead_value("valid_from"),
    )
    first_change = changes.groupBy("booking_id").agg(
        F.min("valid_from").alias("valid_to")
    )
    initial_versions = bookings.join(first_change, "booking_id", "left")
    return initial_versions.unionByName(
        later_versions, allowMissingColumns=True
    ).select(
        "booking_id",
        (F.zeroifnull("changes_so_far") + 1).cast("int").alias("version_number"),
        *UPDATABLE_COLUMNS,
        "valid_from",
        "valid_to",
    )


def join_payments_to_versions(
    payments: DataFrame, bookings: DataFrame, updates: DataFrame, rates: DataFrame
) -> DataFrame:
    """Join each dated payment to its booking as of the payment time, with that version's cost."""
    dated_payments = once(
        payments.filter(F.isnotnull("date_of_payment") & F.isnotnull("booking_id")),
        "confirmation_id",
        "booking_id",
        "amount_paid",
        "date_of_payment",
    )
    payments_with_update = asof_join(
        dated_payments,
        once(updates, "update_id"),
        "booking_id",
        ["date_of_payment", "confirmation_id"],
        UPDATE_ORDER,
        "update",
    )
    return with_cost(
        _apply_update(payments_with_update.join(bookings, "booking_id")), rates
    ).select(
        "confirmation_id",
        "booking_id",
        "update.update_id",
        "room_id",
        "entry_date",
        "exit_date",
        amount("cost").alias("cost_then"),
        amount(F.col("cost") - F.col("amount_paid")).alias("deficit_then"),
    )


def _apply_update(df: DataFrame) -> DataFrame:
    """Overwrite the updatable columns from the `update` struct where it is not null."""
    has_update = F.isnotnull("update")
    assignments = {
        c: F.when(has_update, F.col(f"update.{c}")).otherwise(F.col(c))
        for c in UPDATABLE_COLUMNS
    }
    return df.withColumns(assignments)
