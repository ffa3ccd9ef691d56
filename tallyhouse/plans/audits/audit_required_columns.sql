WITH nulls(table_name, column_name, row_id) AS (
    SELECT 'contacts', 'first_name', contact_id
    FROM contacts WHERE first_name IS NULL
    UNION ALL
    SELECT 'contacts', 'last_name', contact_id
    FROM contacts WHERE last_name IS NULL
    UNION ALL
    SELECT 'contacts', 'phone_number', contact_id
    FROM contacts WHERE phone_number IS NULL
    UNION ALL
    SELECT 'customer_profiles', 'gender', customer_id
    FROM customer_profiles WHERE gender IS NULL
    UNION ALL
    SELECT 'customer_profiles', 'date_of_birth', customer_id
    FROM customer_profiles WHERE date_of_birth IS NULL
    UNION ALL
    SELECT 'customer_addresses', 'street_address', customer_id
    FROM customer_addresses WHERE street_address IS NULL
    UNION ALL
    SELECT 'customer_addresses', 'city', customer_id
    FROM customer_addresses WHERE city IS NULL
    UNION ALL
    SELECT 'customer_addresses', 'state_name', customer_id
    FROM customer_addresses WHERE state_name IS NULL
    UNION ALL
    SELECT 'customer_addresses', 'country_name', customer_id
    FROM customer_addresses WHERE country_name IS NULL
    UNION ALL
    SELECT 'booking_payments', 'booking_id', confirmation_id
    FROM booking_payments WHERE booking_id IS NULL
    UNION ALL
    SELECT 'booking_updates', 'room_id', update_id
    FROM booking_updates WHERE room_id IS NULL
    UNION ALL
    SELECT 'booking_updates', 'client_id', update_id
    FROM booking_updates WHERE client_id IS NULL
    UNION ALL
    SELECT 'shop_orders', 'customer_id', order_id
    FROM shop_orders WHERE customer_id IS NULL
    UNION ALL
    SELECT 'shop_orders', 'product_id', order_id
    FROM shop_orders WHERE product_id IS NULL
    UNION ALL
    SELECT 'shop_orders', 'product_quantity', order_id
    FROM shop_orders WHERE product_quantity IS NULL
    UNION ALL
    SELECT 'purchases', 'quantity_purchased', transaction_id
    FROM purchases WHERE quantity_purchased IS NULL
)
SELECT *, count(*) AS row_count FROM nulls GROUP BY ALL
