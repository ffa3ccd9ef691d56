WITH renumbered AS (
    SELECT customer_id AS old_customer_id,
        row_number() OVER (ORDER BY sign_up_date NULLS FIRST, customer_id) AS new_customer_id
    FROM customer_profiles
), holders(table_name, row_id, old_customer_id) AS (
    SELECT 'customer_profiles', customer_id, customer_id FROM customer_profiles
    UNION SELECT 'customer_addresses', customer_id, customer_id FROM customer_addresses
    UNION SELECT 'shop_orders', order_id, customer_id FROM shop_orders
)
SELECT * FROM holders LEFT JOIN renumbered USING (old_customer_id)
