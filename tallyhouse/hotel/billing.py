"""Reconciliation of payments against booking costs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    truncate_to_day,
    days_crossed,
    is_on_or_before,
    timestamp_literal,
)
from tallyhouse.functions.money import amount, sum_money, total
from tallyhouse.hotel.bookings import is_cancelled
from tallyhouse.hotel.pricing import get_billable_stays, is_stay, with_cost
from tallyhouse.operators.feeds import once
from tallyhouse.operators.running import (
    lag_value,
    running_count,
    running_sum,
    with_running_measures,
)
from tallyhouse.sources.scratch import materialize


def get_received_payments(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated positive payments that have a booking id, including `extra_cols`."""
    valid_payments = payments.filter(
        (F.col("amount_paid") > 0) & F.isnotnull("booking_id")
    )
    return once(
        valid_payments, "confirmation_id", "booking_id", "amount_paid", *extra_cols
    )


def with_payment_totals(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each booking's `payment_count` and `total_paid`, both 0 if it has no payments."""
    payment_totals = (
        get_received_payments(payments)
        .groupBy("booking_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("amount_paid").alias("total_paid"),
        )
    )
    return bookings.join(payment_totals, "booking_id", "left").withColumns(
        {
            "payment_count": F.zeroifnull("payment_count"),
            "total_paid": total(F.zeroifnull("total_paid")),
        }
    )


def compute_payment_deficits(
    payments: DataFrame, bookings: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return each payment with its booking's cost and the deficit, ignoring other payments."""
    costs = with_cost(bookings, rates).select(
        "booking_id", amount("cost").alias("booking_total_cost")
    )
    deficit = amount(F.col("booking_total_cost") - F.col("amount_paid"))
    return (
        once(payments, "confirmation_id")
        .join(costs, "booking_id", "left")
        .select(*payments.columns, "booking_total_cost", deficit.alias("deficit"))
    )


def compute_balances(
    bookings: DataFrame, payments: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute each booking's balance after all payments. Cancelled bookings are not charged."""
    amount_due = F.when(is_cancelled(), 0).otherwise(F.col("cost"))
    balance = F.col("balance")
    settlement = (
        F.when(balance > 0, "owing")
        .when(balance < 0, "refund")
        .when(balance == 0, "settled")
        .otherwise("unknown")
    )
    return (
        with_payment_totals(with_cost(bookings, rates), payments)
        .select(
            "booking_id",
            amount("cost").alias("total_cost"),
            "payment_count",
            "total_paid",
            total(amount_due - F.col("total_paid")).alias("balance"),
        )
        .withColumn("settlement", settlement)
    )


def build_daily_stay_report(
    bookings: DataFrame, payments: DataFrame, rates: DataFrame, run_date: date
) -> DataFrame:
    """Return stays that start, continue or end on `run_date`, with their outstanding `balance`."""
    is_arrival = truncate_to_day("entry_date") == run_date
    is_departure = truncate_to_day("exit_date") == run_date
    is_in_house = is_on_or_before("entry_date", run_date) & (
        F.col("exit_date") >= timestamp_literal(run_date)
    )
    movement = (
        F.when(is_arrival & is_departure, "day_use")
        .when(is_arrival, "arrival")
        .when(is_departure, "departure")
        .otherwise("stayover")
    )
    return with_payment_totals(
        with_cost(bookings.filter(is_stay() & is_in_house), rates), payments
    ).select(
        "booking_id",
        "room_id",
        "client_id",
        movement.alias("movement"),
        "entry_date",
        "exit_date",
        total(F.col("cost") - F.col("total_paid")).alias("balance"),
    )


def compute_aged_receivables(
    bookings: DataFrame, payments: DataFrame, rates: DataFrame, run_date: date
) -> DataFrame:
    """Sum each client's outstanding balances on started stays, bucketed by days since check-in.

    Overpaying one booking does not offset the debt on another.
    """
    started_stays = get_billable_stays(
        bookings.filter(is_on_or_before("entry_date", run_date)), rates
    )
    balance = F.col("cost") - F.col("total_paid")
    age_days = days_crossed("entry_date", F.lit(run_date))
    return (
        with_payment_totals(started_stays, payments)
        .filter(balance > 0)
        .groupBy("client_id")
        .agg(
            F.count("*").alias("open_bookings"),
            sum_money(F.when(age_days <= 30, balance)).alias("owed_0_30"),
            sum_money(F.when(age_days.between(31, 90), balance)).alias("owed_31_90"),
            sum_money(F.when(age_days > 90, balance)).alias("owed_over_90"),
            sum_money(balance).alias("owed_total"),
        )
    )


def build_client_statements(
    bookings: DataFrame, payments: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build a chronological statement of charges and payments per client, with a running balance.

    Payments are credited to the client who made the booking, regardless of who paid. A charge that
    overflows the amount type is shown as null but still counts towards the balance.
    """
    charge_lines = get_billable_stays(bookings, rates).select(
        F.lit(False).alias("is_payment"),
        F.col("booking_id").alias("line_id"),
        "client_id",
        F.col("entry_date").alias("line_time"),
        F.col("cost").alias("amount"),
    )
    payment_lines = (
        get_received_payments(
            payments.filter(F.isnotnull("date_of_payment")), "date_of_payment"
        )
        .join(bookings, "booking_id")
        .select(
            F.lit(True).alias("is_payment"),
            F.col("confirmation_id").alias("line_id"),
            "client_id",
            F.col("date_of_payment").alias("line_time"),
            (-F.col("amount_paid")).alias("amount"),
        )
    )
    statement_lines = with_running_measures(
        materialize(charge_lines.unionByName(payment_lines)),
        ["client_id"],
        ["line_time", "is_payment", "line_id"],
        line_number=running_count(),
        balance=running_sum("amount"),
    )
    return statement_lines.select(
        F.when(F.col("is_payment"), "payment").otherwise("charge").alias("line_kind"),
        "line_id",
        "client_id",
        "line_number",
        "line_time",
        amount("amount").alias("amount"),
        total("balance").alias("balance"),
    )


def find_duplicate_charges(payments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find payments that repeat the same booking and amount under a new id within `max_gap`."""
    lagged_payments = with_running_measures(
        get_received_payments(
            payments.filter(F.isnotnull("date_of_payment")), "date_of_payment"
        ),
        ["booking_id", "amount_paid"],
        ["date_of_payment", "confirmation_id"],
        before=lag_value(F.struct("confirmation_id", "date_of_payment")),
    )
    is_within_gap = (
        F.col("date_of_payment") <= F.col("before.date_of_payment") + max_gap
    )
    return lagged_payments.filter(is_within_gap).select(
        "confirmation_id",
        "booking_id",
        "amount_paid",
        "date_of_payment",
        F.col("before.confirmation_id").alias("previous_confirmation_id"),
    )
