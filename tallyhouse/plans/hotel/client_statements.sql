WITH lines AS (
    SELECT 'charge' AS line_kind, booking_id AS line_id, client_id, entry_date AS line_time,
        (day_price * (exit_date::DATE - entry_date::DATE))::DECIMAL(38, 4) AS exact
    FROM bookings
    JOIN rooms USING (room_id)
    JOIN room_structures USING (structure_id)
    WHERE entry_date < exit_date
    UNION
    SELECT 'payment', confirmation_id, bookings.client_id, date_of_payment, -amount_paid
    FROM booking_payments
    JOIN bookings USING (booking_id)
    WHERE amount_paid > 0 AND date_of_payment IS NOT NULL
)
SELECT line_kind, line_id, client_id, row_number() OVER account AS line_number,
    line_time, TRY_CAST(exact AS DECIMAL(19, 4)) AS amount, sum(exact) OVER account AS balance
FROM lines
WINDOW account AS (PARTITION BY client_id ORDER BY line_time, line_kind, line_id)
