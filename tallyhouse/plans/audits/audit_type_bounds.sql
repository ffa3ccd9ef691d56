WITH measured(table_name, column_name, row_id, found, low, high) AS (
    SELECT 'contacts', 'first_name', contact_id,
        length(rtrim(first_name, ' ')), 0, 20 FROM contacts
    UNION ALL
    SELECT 'contacts', 'middle_name', contact_id,
        length(rtrim(middle_name, ' ')), 0, 20 FROM contacts
    UNION ALL
    SELECT 'contacts', 'last_name', contact_id,
        length(rtrim(last_name, ' ')), 0, 20 FROM contacts
    UNION ALL
    SELECT 'contacts', 'phone_number', contact_id,
        length(rtrim(phone_number, ' ')), 0, 30 FROM contacts
    UNION ALL
    SELECT 'contacts', 'email_address', contact_id,
        length(rtrim(email_address, ' ')), 0, 40 FROM contacts
    UNION ALL
    SELECT 'customer_addresses', 'street_address', customer_id,
        length(rtrim(street_address, ' ')), 0, 50 FROM customer_addresses
    UNION ALL
    SELECT 'customer_addresses', 'city', customer_id,
        length(rtrim(city, ' ')), 0, 30 FROM customer_addresses
    UNION ALL
    SELECT 'customer_addresses', 'state_name', customer_id,
        length(rtrim(state_name, ' ')), 0, 40 FROM customer_addresses
    UNION ALL
    SELECT 'customer_addresses', 'country_name', customer_id,
        length(rtrim(country_name, ' ')), 0, 50 FROM customer_addresses
    UNION ALL
    SELECT 'cancelled_bookings', 'initiator', booking_id,
        length(rtrim(initiator, ' ')), 0, 15 FROM cancelled_bookings
    UNION ALL
    SELECT 'cancelled_bookings', 'reason', booking_id,
        length(rtrim(reason, ' ')), 0, 20 FROM cancelled_bookings
    UNION ALL
    SELECT 'products', 'product_name', product_id,
        length(rtrim(product_name, ' ')), 0, 50 FROM products
    UNION ALL
    SELECT 'shop_orders', 'payment_means', order_id,
        length(rtrim(payment_means, ' ')), 0, 20 FROM shop_orders
    UNION ALL
    SELECT 'products', 'quantity', product_id,
        quantity, -32768, 32767 FROM products
    UNION ALL
    SELECT 'shop_orders', 'product_quantity', order_id,
        product_quantity, -32768, 32767 FROM shop_orders
    UNION ALL
    SELECT 'purchases', 'quantity_purchased', transaction_id,
        quantity_purchased, -32768, 32767 FROM purchases
    UNION ALL
    SELECT 'products', 'unit_price', product_id,
        unit_price, -214748.3648, 214748.3647 FROM products
    UNION ALL
    SELECT 'room_structures', name, structure_id, value, 0, 255
    FROM (UNPIVOT room_structures ON room_length, room_breadth, COLUMNS('^number_of_'))
)
SELECT table_name, column_name, row_id, count(*) AS row_count,
    max(found)::DECIMAL(38, 4) AS max_found
FROM measured
WHERE found NOT BETWEEN low AND high
GROUP BY ALL
