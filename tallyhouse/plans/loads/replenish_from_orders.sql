WITH checked AS (
    SELECT DISTINCT order_id, product_id, product_quantity AS quantity_purchased,
        (SELECT coalesce(max(transaction_id), 99) FROM purchases) AS last_id,
        CASE
            WHEN product_quantity IS NULL THEN 'missing'
            WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
                THEN 'unknown_product'
        END AS reject_reason
    FROM shop_orders
)
SELECT order_id,
    CASE WHEN reject_reason IS NULL
        THEN last_id + count(*) FILTER (reject_reason IS NULL) OVER (ORDER BY order_id)
    END AS transaction_id,
    product_id, quantity_purchased,
    CASE WHEN reject_reason IS NULL
        THEN quantity + sum(quantity_purchased) OVER (PARTITION BY product_id)
    END::BIGINT AS stock_after,
    reject_reason
FROM checked
LEFT JOIN products USING (product_id)
