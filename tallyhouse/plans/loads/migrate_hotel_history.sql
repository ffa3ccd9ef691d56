WITH clients AS (
    SELECT contact_id AS source_id,
        CASE
            WHEN first_name IS NULL OR last_name IS NULL OR phone_number IS NULL THEN 'missing'
            WHEN length(rtrim(first_name, ' ')) > 20 OR length(rtrim(last_name, ' ')) > 20
                OR length(rtrim(phone_number, ' ')) > 15 OR length(rtrim(email_address, ' ')) > 50
                THEN 'too_long'
        END AS reject_reason
    FROM contacts
), client_ids AS (
    SELECT source_id AS client_id, row_number() OVER (ORDER BY source_id) AS new_client
    FROM clients WHERE reject_reason IS NULL
), stays AS (
    SELECT booking_id AS source_id, new_client,
        CASE
            WHEN room_id IS NULL OR client_id IS NULL THEN 'missing'
            WHEN room_id NOT IN (SELECT room_id FROM rooms) THEN 'unknown_room'
            WHEN new_client IS NULL THEN 'unknown_client'
            WHEN entry_date >= exit_date THEN 'date_order'
        END AS reject_reason
    FROM bookings LEFT JOIN client_ids USING (client_id)
), booking_ids AS (
    SELECT source_id AS booking_id, 97 + 3 * row_number() OVER (ORDER BY source_id) AS new_booking
    FROM stays WHERE reject_reason IS NULL
), payments AS (
    SELECT DISTINCT confirmation_id AS source_id, new_client, new_booking,
        CASE
            WHEN booking_id IS NULL THEN 'missing'
            WHEN new_booking IS NULL THEN 'unknown_booking'
            WHEN client_id IS NOT NULL AND new_client IS NULL THEN 'unknown_client'
            WHEN amount_paid <= 0 THEN 'not_positive'
        END AS reject_reason
    FROM booking_payments
    LEFT JOIN booking_ids USING (booking_id)
    LEFT JOIN client_ids USING (client_id)
), moved (table_name, source_id, new_client, new_booking, new_payment, reject_reason) AS (
    SELECT 'contacts', source_id, new_client, NULL, NULL, reject_reason
    FROM clients LEFT JOIN client_ids ON client_id = source_id
    UNION ALL
    SELECT 'bookings', source_id, new_client, new_booking, NULL, reject_reason
    FROM stays LEFT JOIN booking_ids ON booking_id = source_id
    UNION ALL
    SELECT 'booking_payments', source_id, new_client, new_booking,
        99 + row_number() OVER (PARTITION BY reject_reason ORDER BY source_id), reject_reason
    FROM payments
    UNION ALL
    SELECT 'cancelled_bookings', booking_id, NULL, new_booking, NULL,
        CASE
            WHEN new_booking IS NULL THEN 'unknown_booking'
            WHEN length(rtrim(reason, ' ')) > 20 THEN 'too_long'
            WHEN lower(rtrim(initiator, ' ')) NOT IN ('clients', 'management') THEN 'initiator'
        END
    FROM cancelled_bookings LEFT JOIN booking_ids USING (booking_id)
)
SELECT table_name, source_id,
    CASE WHEN reject_reason IS NULL THEN new_client END AS client_id,
    CASE WHEN reject_reason IS NULL THEN new_booking END AS booking_id,
    CASE WHEN reject_reason IS NULL THEN new_payment END AS confirmation_id,
    reject_reason
FROM moved
