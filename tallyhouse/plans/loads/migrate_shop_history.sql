WITH people AS (
    SELECT customer_id,
        CASE
            WHEN contacts.contact_id IS NULL THEN 'unknown_contact'
            WHEN first_name IS NULL OR last_name IS NULL OR gender IS NULL OR date_of_birth IS NULL
                OR phone_number IS NULL OR email_address IS NULL THEN 'missing'
            WHEN length(rtrim(first_name, ' ')) > 20 OR length(rtrim(middle_name, ' ')) > 20
                OR length(rtrim(last_name, ' ')) > 20 OR length(rtrim(phone_number, ' ')) > 30
                OR length(rtrim(email_address, ' ')) > 40 THEN 'too_long'
            WHEN lower(rtrim(gender, ' ')) NOT IN ('m', 'f') THEN 'gender'
            ELSE 'accepted'
        END AS outcome
    FROM customer_profiles LEFT JOIN contacts ON contacts.contact_id = customer_profiles.contact_id
), loaded AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS new_id
    FROM people WHERE outcome = 'accepted'
), judged (table_name, source_id, quantity, outcome) AS (
    SELECT 'customer_profiles', customer_id, NULL, outcome FROM people
    UNION ALL
    SELECT 'customer_addresses', customer_id, NULL,
        CASE
            WHEN street_address IS NULL OR city IS NULL OR state_name IS NULL
                OR country_name IS NULL THEN 'missing'
            WHEN length(rtrim(street_address, ' ')) > 50 OR length(rtrim(city, ' ')) > 30
                OR length(rtrim(state_name, ' ')) > 40 OR length(rtrim(country_name, ' ')) > 50
                THEN 'too_long'
            WHEN customer_id IS NOT NULL AND new_id IS NULL THEN 'unknown_customer'
            ELSE 'accepted'
        END
    FROM customer_addresses LEFT JOIN loaded USING (customer_id)
    UNION ALL
    SELECT 'shop_orders', customer_id, product_quantity,
        CASE
            WHEN customer_id IS NULL OR product_id IS NULL OR product_quantity IS NULL
                THEN 'missing'
            WHEN product_quantity NOT BETWEEN -32768 AND 32767
                OR length(rtrim(payment_means, ' ')) > 20 THEN 'out_of_bounds'
            WHEN new_id IS NULL THEN 'unknown_customer'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            WHEN order_date >= delivery_date THEN 'date_order'
            ELSE 'accepted'
        END
    FROM (SELECT DISTINCT * FROM shop_orders) LEFT JOIN loaded USING (customer_id)
)
SELECT table_name, source_id, outcome,
    max(new_id) FILTER (outcome = 'accepted') AS customer_id,
    count(*) AS row_count,
    (sum(quantity) FILTER (outcome = 'accepted'))::BIGINT AS units
FROM judged LEFT JOIN loaded ON loaded.customer_id = source_id
GROUP BY table_name, source_id, outcome
