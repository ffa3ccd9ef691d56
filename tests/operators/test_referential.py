import pytest

from tallyhouse.catalog import HOTEL
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.referential import delete_parents, rekey_parents
from tallyhouse.sources.tables import SourceTables
from tests.support import collect_tuples


@pytest.fixture
def tables(spark, extract):
    source_dir = extract(
        contacts=[(n, None, None, None, None, None) for n in (1, 2)],
        rooms=[(n, 1, "First-Floor") for n in (1, 2, 3)],
        bookings=[(100 + n, n, 1, None, None, None) for n in (1, 2, 3)],
        booking_payments=[(1, 101, 2, None, None)],
    )
    return SourceTables(spark, source_dir)


def test_swapped_keys_are_not_mapped_twice(spark, tables):
    key_map_df = spark.sql("FROM VALUES (1L, 2L), (2L, 1L) AS t(room_id, new_id)")
    bookings_df = rekey_parents(tables, HOTEL, "rooms", key_map_df)["bookings"]
    assert dict(collect_tuples(bookings_df.select("booking_id", "room_id"))) == {
        101: 2,
        102: 1,
        103: 3,
    }


def test_booking_with_payments_cannot_be_rekeyed(spark, tables):
    def rekey_booking(booking_id):
        key_map_df = spark.sql(f"SELECT {booking_id}L AS booking_id, 999L AS new_id")
        return rekey_parents(tables, HOTEL, "bookings", key_map_df)

    assert rekey_booking(102)["bookings"].filter("booking_id = 999").count() == 1
    with pytest.raises(ConstraintViolation, match="booking_payments"):
        rekey_booking(101)


def test_deleting_contact_requires_placeholder_for_bookings_but_not_payments(
    spark, tables
):
    def delete_contact(contact_id):
        keys_df = spark.sql(f"SELECT {contact_id}L AS contact_id")
        return delete_parents(tables, HOTEL, "contacts", keys_df)

    assert delete_contact(2)["booking_payments"].first().client_id is None
    with pytest.raises(ConstraintViolation, match="bookings would lose its client_id"):
        delete_contact(1)
