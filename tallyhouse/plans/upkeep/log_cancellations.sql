SELECT *, false AS is_new FROM cancelled_bookings
UNION ALL
SELECT booking_id, 'Management', 'Unpaid', TIMESTAMP '2024-01-28 10:30:00', true
FROM bookings
WHERE booking_id IN (SELECT booking_id FROM booking_updates WHERE entry_date IS NULL)
    AND booking_id NOT IN (SELECT booking_id FROM cancelled_bookings)
