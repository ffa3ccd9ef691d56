WITH states AS (
    SELECT booking_id, room_id, client_id, entry_date, exit_date,
        NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS update_id
    FROM bookings
    UNION
    SELECT booking_id, room_id, client_id, entry_date, exit_date, updated_at, update_id
    FROM booking_updates SEMI JOIN bookings USING (booking_id)
), changes AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY booking_id ORDER BY valid_from NULLS FIRST, update_id)
    QUALIFY update_id IS NULL
        OR room_id IS DISTINCT FROM lag(room_id) OVER history
        OR client_id IS DISTINCT FROM lag(client_id) OVER history
        OR entry_date IS DISTINCT FROM lag(entry_date) OVER history
        OR exit_date IS DISTINCT FROM lag(exit_date) OVER history
)
SELECT booking_id, (row_number() OVER history)::INT AS version_number,
    room_id, client_id, entry_date, exit_date,
    valid_from, lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY booking_id ORDER BY valid_from NULLS FIRST, update_id)
