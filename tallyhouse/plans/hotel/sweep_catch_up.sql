WITH runs AS (
    FROM generate_series(
        TIMESTAMP '2023-01-01 10:30:00', TIMESTAMP '2024-01-28 10:30:00', INTERVAL 1 DAY
    ) AS series(run_time)
), paid AS (
    SELECT booking_id, min(date_of_payment) AS paid_at,
        min(coalesce(date_of_payment, '-infinity')) AS seen_from
    FROM booking_payments
    GROUP BY booking_id
)
SELECT booking_id, min(run_time) AS cancel_time, paid_at
FROM bookings
LEFT JOIN paid USING (booking_id)
JOIN runs ON entry_date::DATE <= run_time::DATE
WHERE coalesce(booking_placement_date <= run_time, true) AND coalesce(seen_from > run_time, true)
GROUP BY booking_id, paid_at
