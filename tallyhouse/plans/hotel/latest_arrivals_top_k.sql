SELECT row_number() OVER (ORDER BY entry_date DESC NULLS LAST, booking_id DESC)::INT AS place,
    booking_id, room_id, client_id, entry_date, exit_date
FROM bookings
QUALIFY place <= 100
