WITH states AS (
    SELECT booking_id, room_id, entry_date, exit_date,
        NULL::TIMESTAMP AS updated_at, NULL::BIGINT AS update_id
    FROM bookings
    UNION ALL
    SELECT booking_id, room_id, entry_date, exit_date, updated_at, update_id
    FROM booking_updates SEMI JOIN bookings USING (booking_id)
), matched AS (
    FROM booking_payments
    JOIN states USING (booking_id)
    WHERE coalesce(updated_at, date_of_payment) <= date_of_payment
    QUALIFY row_number() OVER (
        PARTITION BY confirmation_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT confirmation_id, booking_id, update_id, room_id, entry_date, exit_date,
    (day_price * (exit_date::DATE - entry_date::DATE))::DECIMAL(19, 4) AS cost_then,
    (cost_then - amount_paid)::DECIMAL(19, 4) AS deficit_then
FROM matched
LEFT JOIN rooms USING (room_id)
LEFT JOIN room_structures USING (structure_id)
