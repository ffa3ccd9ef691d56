WITH latest AS (
    SELECT *,
        TIMESTAMP '2024-01-28 10:30:00' AS now,
        bool_or(entry_date <= now AND now < exit_date) OVER (PARTITION BY room_id) AS occupied
    FROM bookings
    QUALIFY row_number() OVER (
        PARTITION BY room_id ORDER BY entry_date DESC NULLS LAST, booking_id DESC
    ) = 1
)
SELECT room_id,
    booking_id AS latest_booking_id,
    CASE
        WHEN entry_date IS NULL THEN 'Available'
        WHEN exit_date IS NULL OR exit_date = now THEN NULL
        WHEN entry_date <= now AND now < exit_date THEN 'Booked'
        ELSE 'Available'
    END AS availability_status,
    coalesce(occupied, false) AS occupied_now
FROM rooms
LEFT JOIN latest USING (room_id)
