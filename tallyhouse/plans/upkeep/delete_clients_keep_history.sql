WITH former AS (
    SELECT contact_id
    FROM contacts
    JOIN bookings ON client_id = contact_id
    GROUP BY contact_id
    HAVING max(booking_placement_date) < '2023-07-01'
), placeholder AS (
    SELECT coalesce(max(contact_id), 0) + 1 AS contact_id FROM contacts
)
SELECT 'contacts' AS table_name, contact_id AS row_id, contact_id AS client_id
FROM (SELECT contact_id FROM contacts EXCEPT FROM former UNION FROM placeholder)
UNION ALL
SELECT 'bookings', booking_id, if(client_id IN (FROM former), (FROM placeholder), client_id)
FROM bookings
UNION ALL
SELECT DISTINCT 'booking_payments', confirmation_id, if(client_id IN (FROM former), NULL, client_id)
FROM booking_payments
