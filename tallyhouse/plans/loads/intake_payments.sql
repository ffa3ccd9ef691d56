SELECT DISTINCT *,
    CASE
        WHEN booking_id IS NULL THEN 'missing'
        WHEN booking_id NOT IN (SELECT booking_id FROM bookings) THEN 'unknown_booking'
        WHEN client_id IS NOT NULL AND client_id NOT IN (SELECT contact_id FROM contacts)
            THEN 'unknown_client'
        WHEN amount_paid <= 0 THEN 'not_positive'
    END AS reject_reason
FROM booking_payments
