WITH winners AS (
    FROM booking_updates
    WHERE room_id IN (SELECT room_id FROM rooms)
        AND client_id IN (SELECT contact_id FROM contacts)
        AND coalesce(entry_date < exit_date, true)
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS update_id FROM bookings ANTI JOIN winners USING (booking_id)
UNION ALL
SELECT booking_id, winners.room_id, winners.client_id, booking_placement_date,
    winners.entry_date, winners.exit_date, update_id
FROM bookings
JOIN winners USING (booking_id)
