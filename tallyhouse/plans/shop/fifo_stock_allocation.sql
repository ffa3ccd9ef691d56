WITH moves AS (
    SELECT product_id, purchase_date AS moved_at, 0 AS is_order, transaction_id AS id,
        quantity_purchased::BIGINT AS change
    FROM purchases WHERE quantity_purchased > 0 AND purchase_date IS NOT NULL
    UNION
    SELECT product_id, order_date, 1, order_id, -product_quantity::BIGINT
    FROM shop_orders WHERE product_quantity > 0 AND order_date IS NOT NULL
), supplies AS (
    SELECT product_id, 'opening' AS supply_kind, NULL::TIMESTAMP AS moved_at,
        NULL::BIGINT AS transaction_id, greatest(quantity, 0) AS size
    FROM products
    UNION ALL
    SELECT product_id, 'purchase', moved_at, id, change
    FROM moves SEMI JOIN products USING (product_id) WHERE is_order = 0
    UNION ALL
    SELECT product_id, 'unfilled', NULL, NULL, 9223372036854775807 FROM products
), supply AS (
    SELECT *,
        sum(size) OVER (PARTITION BY product_id ORDER BY supply_kind, moved_at, transaction_id)
            AS upto
    FROM supplies
), demand AS (
    SELECT product_id, id AS order_id, -change AS size,
        sum(-change) OVER (PARTITION BY product_id ORDER BY moved_at, id) AS upto
    FROM moves
    WHERE is_order = 1
)
SELECT order_id, supply_kind, transaction_id, product_id,
    (
        least(supply.upto, demand.upto)
        - greatest(supply.upto - supply.size, demand.upto - demand.size)
    )::BIGINT AS units
FROM demand
JOIN supply USING (product_id)
WHERE units > 0
