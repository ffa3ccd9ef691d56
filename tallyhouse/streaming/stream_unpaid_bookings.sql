SELECT booking_id, client_id, entry_date, entry_date::DATE <= DATE '2024-01-28' AS is_due
FROM bookings
ANTI JOIN booking_payments USING (booking_id)
WHERE entry_date IS NOT NULL
