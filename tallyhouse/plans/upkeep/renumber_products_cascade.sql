WITH renumbered AS (
    SELECT product_id AS old_product_id,
        row_number() OVER (ORDER BY product_name, product_id) AS new_product_id
    FROM products
), holders(table_name, row_id, old_product_id) AS (
    SELECT 'products', product_id, product_id FROM products
    UNION SELECT 'shop_orders', order_id, product_id FROM shop_orders
    UNION SELECT 'purchases', transaction_id, product_id FROM purchases
)
SELECT * FROM holders LEFT JOIN renumbered USING (old_product_id)
