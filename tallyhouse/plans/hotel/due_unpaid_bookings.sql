SELECT booking_id, room_id, client_id, entry_date,
    (DATE '2024-01-28' - entry_date::DATE)::INT AS days_overdue,
    phone_number, email_address
FROM bookings
ANTI JOIN booking_payments USING (booking_id)
LEFT JOIN contacts ON contact_id = client_id
WHERE days_overdue >= 0
