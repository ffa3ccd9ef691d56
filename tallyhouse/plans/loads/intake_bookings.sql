WITH checked AS (
    SELECT * RENAME (booking_id AS source_id),
        CASE
            WHEN room_id NOT IN (SELECT room_id FROM rooms) THEN 'unknown_room'
            WHEN client_id NOT IN (SELECT contact_id FROM contacts) THEN 'unknown_client'
            WHEN entry_date >= exit_date THEN 'date_order'
        END AS reject_reason
    FROM bookings
)
SELECT source_id,
    CASE WHEN reject_reason IS NULL
        THEN 97 + 3 * count(*) FILTER (reject_reason IS NULL) OVER (ORDER BY source_id)
    END AS booking_id,
    * EXCLUDE (source_id)
FROM checked
