SELECT *,
    CASE
        WHEN booking_id NOT IN (
            SELECT booking_id FROM bookings WHERE booking_placement_date < '2023-07-01'
        ) THEN 'kept'
        WHEN has_payment OR has_log_row THEN 'refused'
        ELSE 'deleted'
    END AS outcome
FROM (
    SELECT booking_id,
        coalesce(booking_id IN (SELECT booking_id FROM booking_payments), false) AS has_payment,
        booking_id IN (SELECT booking_id FROM cancelled_bookings) AS has_log_row
    FROM bookings
)
