WITH all_products AS (
    SELECT * FROM products
    UNION ALL
    SELECT * FROM late_products ANTI JOIN products USING (product_id)
), faults AS (
    SELECT DISTINCT *,
        CASE
            WHEN customer_id IS NULL OR product_id IS NULL OR product_quantity IS NULL
                THEN 'missing'
            WHEN product_quantity NOT BETWEEN -32768 AND 32767
                OR length(rtrim(payment_means, ' ')) > 20 THEN 'out_of_bounds'
        END AS bad_value,
        CASE WHEN order_date >= delivery_date THEN 'date_order' END AS bad_dates,
        customer_id IN (SELECT customer_id FROM customer_profiles) AS known_at_first
    FROM shop_orders
), judged AS (
    SELECT *,
        coalesce(bad_value, CASE
            WHEN NOT known_at_first THEN 'unknown_customer'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
        END, bad_dates) AS first_reason,
        coalesce(bad_value, CASE
            WHEN NOT known_at_first
                AND customer_id NOT IN (SELECT customer_id FROM late_customer_profiles)
                THEN 'unknown_customer'
            WHEN product_id NOT IN (SELECT product_id FROM all_products) THEN 'unknown_product'
        END, bad_dates) AS reject_reason
    FROM faults
), levels AS (
    SELECT product_id, (quantity - sum(product_quantity))::BIGINT AS stock
    FROM judged JOIN all_products USING (product_id)
    WHERE reject_reason IS NULL
    GROUP BY product_id, quantity
)
SELECT order_id, customer_id, product_id, product_quantity, first_reason, reject_reason,
    CASE WHEN reject_reason IS NULL THEN stock END AS stock_left
FROM judged LEFT JOIN levels USING (product_id)
WHERE first_reason IS NOT NULL
