WITH ids(table_name, key_value) AS (
    SELECT 'booking_payments', confirmation_id FROM booking_payments
    UNION ALL SELECT 'booking_updates', update_id FROM booking_updates
    UNION ALL SELECT 'shop_orders', order_id FROM shop_orders
    UNION ALL SELECT 'purchases', transaction_id FROM purchases
)
SELECT table_name, key_value, count(*) AS row_count
FROM ids
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
