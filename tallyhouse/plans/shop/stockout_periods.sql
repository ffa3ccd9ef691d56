WITH moves AS (
    SELECT product_id, purchase_date AS moved_at, 0 AS is_order, transaction_id AS id,
        quantity_purchased::BIGINT AS change
    FROM purchases WHERE quantity_purchased > 0 AND purchase_date IS NOT NULL
    UNION
    SELECT product_id, order_date, 1, order_id, -product_quantity::BIGINT
    FROM shop_orders WHERE product_quantity > 0 AND order_date IS NOT NULL
), levels AS (
    SELECT *, quantity + sum(change) OVER timeline AS stock,
        row_number() OVER timeline AS step,
        lead(moved_at) OVER timeline AS next_at
    FROM moves
    JOIN products USING (product_id)
    WINDOW timeline AS (PARTITION BY product_id ORDER BY moved_at, is_order, id)
), runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY product_id ORDER BY step) AS run
    FROM levels
    WHERE stock < 0
)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY run)::INT AS period_number,
    min(moved_at) AS started_at,
    last(next_at ORDER BY step) AS ended_at,
    min(stock)::BIGINT AS lowest_stock,
    sum(is_order)::BIGINT AS order_count
FROM runs
GROUP BY product_id, run
