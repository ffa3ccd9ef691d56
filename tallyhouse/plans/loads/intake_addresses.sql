SELECT *,
    CASE
        WHEN street_address IS NULL OR city IS NULL OR state_name IS NULL OR country_name IS NULL
            THEN 'missing'
        WHEN length(rtrim(street_address, ' ')) > 50 OR length(rtrim(city, ' ')) > 30
            OR length(rtrim(state_name, ' ')) > 40 OR length(rtrim(country_name, ' ')) > 50
            THEN 'too_long'
        WHEN customer_id IS NOT NULL
            AND customer_id NOT IN (SELECT customer_id FROM customer_profiles)
            THEN 'unknown_customer'
    END AS reject_reason
FROM customer_addresses
