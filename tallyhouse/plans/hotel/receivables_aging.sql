WITH paid AS (
    SELECT booking_id, count(*) AS payments, sum(amount_paid) AS amount
    FROM (SELECT DISTINCT * FROM booking_payments WHERE amount_paid > 0)
    GROUP BY booking_id
), debts AS (
    SELECT client_id, DATE '2024-01-28' - entry_date::DATE AS age,
        day_price * (exit_date::DATE - entry_date::DATE) - coalesce(amount, 0) AS debt
    FROM bookings
    JOIN rooms USING (room_id)
    JOIN room_structures USING (structure_id)
    LEFT JOIN paid USING (booking_id)
    WHERE entry_date < exit_date
)
SELECT client_id, count(*) AS open_bookings,
    sum(if(age <= 30, debt, 0)) AS owed_0_30,
    sum(if(age BETWEEN 31 AND 90, debt, 0)) AS owed_31_90,
    sum(if(age > 90, debt, 0)) AS owed_over_90,
    sum(debt) AS owed_total
FROM debts
WHERE age >= 0 AND debt > 0
GROUP BY client_id
