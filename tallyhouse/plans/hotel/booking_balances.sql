WITH paid AS (
    SELECT booking_id, count(*) AS payments, sum(amount_paid) AS amount
    FROM (SELECT DISTINCT * FROM booking_payments WHERE amount_paid > 0)
    GROUP BY booking_id
)
SELECT booking_id,
    (day_price * (exit_date::DATE - entry_date::DATE))::DECIMAL(19, 4) AS total_cost,
    coalesce(payments, 0) AS payment_count,
    coalesce(amount, 0) AS total_paid,
    if(entry_date IS NULL, 0, total_cost) - total_paid AS balance,
    CASE
        WHEN balance IS NULL THEN 'unknown'
        WHEN balance > 0 THEN 'owing'
        WHEN balance < 0 THEN 'refund'
        ELSE 'settled'
    END AS settlement
FROM bookings
LEFT JOIN rooms USING (room_id)
LEFT JOIN room_structures USING (structure_id)
LEFT JOIN paid USING (booking_id)
