"""Entity resolution for contacts, where one person may be registered under multiple ids."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.text import normalize_label
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup, with_group_aggregates


def group_linked_contacts(contacts: DataFrame) -> DataFrame:
    """Group contacts into connected components by shared email address or phone number.

    Phone numbers are compared on digits only, and all-zero placeholders are ignored. Each contact
    is linked only to the lowest contact id sharing a value, so a high-frequency value produces one
    edge per contact rather than one per pair.
    """
    phone_digits = F.regexp_replace("phone_number", "[^0-9]", "")
    match_keys = F.array(
        normalize_label("email_address"),
        F.when(phone_digits.rlike("[1-9]"), phone_digits),
    )
    contact_keys = contacts.select(
        "contact_id", F.posexplode(match_keys).alias("kind", "value")
    ).filter(F.isnotnull("value"))
    edges = with_group_aggregates(
        contact_keys, ["kind", "value"], first_holder=F.min("contact_id")
    )
    components = connected_components(edges.select("contact_id", "first_holder")).toDF(
        "contact_id", "group_id"
    )
    member_counts = components.groupBy("group_id").agg(F.count("*").alias("others"))
    contact_groups = contacts.join(components, "contact_id", "left").select(
        "contact_id", F.coalesce("group_id", "contact_id").alias("group_id")
    )
    return lookup(contact_groups, member_counts, ["group_id"]).select(
        "contact_id", "group_id", (F.zeroifnull("others") + 1).alias("group_size")
    )


def map_duplicate_contact_ids(contacts: DataFrame) -> DataFrame:
    """Map each duplicate contact id (`old_id`) to the person's lowest id (`new_id`).

    Contacts are duplicates if their normalized first name, last name and email match and none of
    them is blank.
    """
    match_cols = ["first_name", "last_name", "email_address"]
    normalized_contacts = contacts.select(
        F.col("contact_id").alias("old_id"),
        *[normalize_label(name).alias(name) for name in match_cols]
    ).dropna()
    return (
        with_group_aggregates(normalized_contacts, match_cols, new_id=F.min("old_id"))
        .filter(F.col("old_id") != F.col("new_id"))
        .select("old_id", "new_id")
    )


def find_inactive_clients(
    contacts: DataFrame, bookings: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the `contact_id` of each client whose last booking was placed before `cutoff`."""
    return (
        bookings.groupBy(F.col("client_id").alias("contact_id"))
        .agg(F.max("booking_placement_date").alias("last_booked"))
        .filter(F.col("last_booked") < timestamp_literal(cutoff))
        .join(contacts, "contact_id", "left_semi")
        .select("contact_id")
    )
