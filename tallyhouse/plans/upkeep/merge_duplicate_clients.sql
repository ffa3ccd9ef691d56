WITH people AS (
    SELECT contact_id AS old_id, lower(trim(first_name, ' ')) AS given,
        lower(trim(last_name, ' ')) AS family, lower(trim(email_address, ' ')) AS email
    FROM contacts
), retired AS (
    SELECT old_id, min(old_id) OVER (PARTITION BY given, family, email) AS new_id
    FROM people
    WHERE given <> '' AND family <> '' AND email <> ''
    QUALIFY new_id < old_id
), holders(table_name, row_id, old_id) AS (
    SELECT 'contacts', contact_id, contact_id FROM contacts
    UNION SELECT 'customer_profiles', customer_id, contact_id FROM customer_profiles
    UNION SELECT 'bookings', booking_id, client_id FROM bookings
    UNION SELECT 'booking_payments', confirmation_id, client_id FROM booking_payments
)
SELECT table_name, row_id, old_id, new_id FROM holders JOIN retired USING (old_id)
