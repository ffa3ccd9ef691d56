WITH marked AS (
    SELECT *,
        coalesce(entry_date::DATE <= DATE '2024-01-28', false) AND NOT EXISTS (
            FROM booking_payments WHERE booking_payments.booking_id = bookings.booking_id
        ) AS swept
    FROM bookings
), log AS (
    FROM cancelled_bookings
    UNION ALL
    SELECT booking_id, 'Management', 'Unpaid', TIMESTAMP '2024-01-28 10:30:00'
    FROM marked ANTI JOIN cancelled_bookings USING (booking_id)
    WHERE swept
)
SELECT * REPLACE (
    if(swept, NULL, entry_date) AS entry_date, if(swept, NULL, exit_date) AS exit_date
)
FROM marked
LEFT JOIN log USING (booking_id)
