WITH checked AS (
    SELECT DISTINCT order_id, product_id, product_quantity,
        CASE
            WHEN customer_id IS NULL OR product_id IS NULL OR product_quantity IS NULL
                THEN 'missing'
            WHEN product_quantity NOT BETWEEN -32768 AND 32767
                OR length(rtrim(payment_means, ' ')) > 20 THEN 'out_of_bounds'
            WHEN customer_id NOT IN (SELECT customer_id FROM customer_profiles)
                THEN 'unknown_customer'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            WHEN order_date >= delivery_date THEN 'date_order'
        END AS reject_reason
    FROM shop_orders
)
SELECT checked.*,
    CASE WHEN reject_reason IS NULL
        THEN quantity - sum(product_quantity) OVER (PARTITION BY product_id, reject_reason)
    END::BIGINT AS stock_left
FROM checked
LEFT JOIN products USING (product_id)
