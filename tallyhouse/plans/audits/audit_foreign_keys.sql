WITH unmatched(table_name, column_name, missing_id, parent_table) AS (
    SELECT 'rooms', 'structure_id', structure_id, 'room_structures'
    FROM rooms ANTI JOIN room_structures USING (structure_id)
    UNION ALL
    SELECT 'bookings', 'room_id', room_id, 'rooms'
    FROM bookings ANTI JOIN rooms USING (room_id)
    UNION ALL
    SELECT 'bookings', 'client_id', client_id, 'contacts'
    FROM bookings ANTI JOIN contacts ON client_id = contact_id
    UNION ALL
    SELECT 'booking_payments', 'client_id', client_id, 'contacts'
    FROM booking_payments ANTI JOIN contacts ON client_id = contact_id
    UNION ALL
    SELECT 'booking_payments', 'booking_id', booking_id, 'bookings'
    FROM booking_payments ANTI JOIN bookings USING (booking_id)
    UNION ALL
    SELECT 'cancelled_bookings', 'booking_id', booking_id, 'bookings'
    FROM cancelled_bookings ANTI JOIN bookings USING (booking_id)
    UNION ALL
    SELECT 'customer_addresses', 'customer_id', customer_id, 'customer_profiles'
    FROM customer_addresses ANTI JOIN customer_profiles USING (customer_id)
    UNION ALL
    SELECT 'shop_orders', 'customer_id', customer_id, 'customer_profiles'
    FROM shop_orders ANTI JOIN customer_profiles USING (customer_id)
    UNION ALL
    SELECT 'shop_orders', 'product_id', product_id, 'products'
    FROM shop_orders ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'purchases', 'product_id', product_id, 'products'
    FROM purchases ANTI JOIN products USING (product_id)
)
SELECT *, count(*) AS row_count FROM unmatched WHERE missing_id IS NOT NULL GROUP BY ALL
