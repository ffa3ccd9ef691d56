WITH people AS (
    SELECT contact_id AS row_id,
        if(first_name IS NULL OR last_name IS NULL OR phone_number IS NULL, 'invalid', 'accepted')
            AS outcome
    FROM contacts
), layouts AS (
    SELECT structure_id AS row_id,
        if(
            lower(rtrim(room_type, ' ')) IN ('single', 'double', 'mega', 'enterprise')
                AND day_price > 0,
            'accepted', 'invalid'
        ) AS outcome
    FROM room_structures
), places AS (
    SELECT room_id AS row_id,
        CASE
            WHEN lower(rtrim(floor_location, ' ')) NOT IN ('first-floor', 'last-floor')
                THEN 'invalid'
            WHEN layouts.outcome = 'accepted' THEN 'accepted'
            ELSE 'orphan'
        END AS outcome
    FROM rooms
    LEFT JOIN layouts ON layouts.row_id = structure_id
), stays AS (
    SELECT booking_id AS row_id,
        CASE
            WHEN entry_date >= exit_date THEN 'invalid'
            WHEN places.outcome = 'accepted' AND people.outcome = 'accepted' THEN 'accepted'
            ELSE 'orphan'
        END AS outcome
    FROM bookings
    LEFT JOIN places ON places.row_id = room_id
    LEFT JOIN people ON people.row_id = client_id
), payments AS (
    SELECT DISTINCT confirmation_id,
        CASE
            WHEN booking_id IS NULL OR amount_paid <= 0 THEN 'invalid'
            WHEN stays.outcome = 'accepted' AND (client_id IS NULL OR people.outcome = 'accepted')
                THEN 'accepted'
            ELSE 'orphan'
        END
    FROM booking_payments
    LEFT JOIN stays ON stays.row_id = booking_id
    LEFT JOIN people ON people.row_id = client_id
), log AS (
    SELECT booking_id,
        CASE
            WHEN lower(rtrim(initiator, ' ')) NOT IN ('clients', 'management') THEN 'invalid'
            WHEN stays.outcome = 'accepted' THEN 'accepted'
            ELSE 'orphan'
        END
    FROM cancelled_bookings
    LEFT JOIN stays ON stays.row_id = booking_id
)
SELECT 'contacts' AS table_name, * FROM people
UNION ALL SELECT 'room_structures', * FROM layouts
UNION ALL SELECT 'rooms', * FROM places
UNION ALL SELECT 'bookings', * FROM stays
UNION ALL SELECT 'booking_payments', * FROM payments
UNION ALL SELECT 'cancelled_bookings', * FROM log
