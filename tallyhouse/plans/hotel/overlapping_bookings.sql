WITH stays AS (FROM bookings WHERE entry_date < exit_date)
SELECT a.booking_id AS first_booking_id, b.booking_id AS second_booking_id, room_id,
    greatest(a.entry_date, b.entry_date) AS overlap_start,
    least(a.exit_date, b.exit_date) AS overlap_end,
    a.client_id = b.client_id AS same_client
FROM stays AS a
JOIN stays AS b USING (room_id)
WHERE a.booking_id < b.booking_id AND a.entry_date < b.exit_date AND b.entry_date < a.exit_date
