SELECT 'room_structures' AS table_name, structure_id AS row_id, 'positive' AS check_name,
    day_price AS amount, NULL::TIMESTAMP AS start_time, NULL::TIMESTAMP AS end_time
FROM room_structures WHERE day_price <= 0
UNION
SELECT 'booking_payments', confirmation_id, 'positive', amount_paid, NULL, NULL
FROM booking_payments WHERE amount_paid <= 0
UNION
SELECT 'bookings', booking_id, 'date_order', NULL, entry_date, exit_date
FROM bookings WHERE entry_date >= exit_date
UNION
SELECT 'shop_orders', order_id, 'date_order', NULL, order_date, delivery_date
FROM shop_orders WHERE order_date >= delivery_date
