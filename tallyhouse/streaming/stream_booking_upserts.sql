WITH winners AS (
    FROM booking_updates
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS updated_at
FROM bookings ANTI JOIN winners USING (booking_id)
UNION ALL
SELECT booking_id, winners.room_id, winners.client_id, booking_placement_date,
    winners.entry_date, winners.exit_date, update_id, updated_at
FROM winners
LEFT JOIN bookings USING (booking_id)
