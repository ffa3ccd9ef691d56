WITH paid AS (
    SELECT booking_id, sum(amount_paid) AS amount
    FROM (SELECT DISTINCT * FROM booking_payments WHERE amount_paid > 0)
    GROUP BY booking_id
)
SELECT booking_id, room_id, client_id,
    CASE
        WHEN entry_date::DATE = exit_date::DATE THEN 'day_use'
        WHEN entry_date::DATE = DATE '2024-01-28' THEN 'arrival'
        WHEN exit_date::DATE = DATE '2024-01-28' THEN 'departure'
        ELSE 'stayover'
    END AS movement,
    entry_date, exit_date,
    day_price * (exit_date::DATE - entry_date::DATE) - coalesce(amount, 0) AS balance
FROM bookings
LEFT JOIN rooms USING (room_id)
LEFT JOIN room_structures USING (structure_id)
LEFT JOIN paid USING (booking_id)
WHERE entry_date < exit_date AND DATE '2024-01-28' BETWEEN entry_date::DATE AND exit_date::DATE
