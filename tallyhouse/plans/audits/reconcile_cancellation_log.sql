SELECT booking_id, 'not_logged' AS finding, NULL::TIMESTAMP AS cancel_date
FROM bookings ANTI JOIN cancelled_bookings USING (booking_id)
WHERE entry_date IS NULL
UNION ALL
SELECT booking_id, 'still_live', cancel_date
FROM bookings JOIN cancelled_bookings USING (booking_id)
WHERE entry_date IS NOT NULL
UNION ALL
SELECT booking_id, 'unknown_booking', cancel_date
FROM cancelled_bookings ANTI JOIN bookings USING (booking_id)
UNION ALL
SELECT booking_id, 'half_cleared', cancel_date
FROM bookings LEFT JOIN cancelled_bookings USING (booking_id)
WHERE entry_date IS NULL AND exit_date IS NOT NULL
