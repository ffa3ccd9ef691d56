WITH moves AS (
    SELECT product_id, purchase_date::DATE AS stock_day, quantity_purchased AS bought, 0 AS sold
    FROM (SELECT DISTINCT * FROM purchases)
    UNION ALL
    SELECT product_id, order_date::DATE, 0, product_quantity
    FROM (SELECT DISTINCT * FROM shop_orders)
), days AS (
    SELECT product_id, stock_day, sum(bought)::BIGINT AS units_in, sum(sold)::BIGINT AS units_out
    FROM moves
    WHERE stock_day IS NOT NULL AND bought IS NOT NULL AND sold IS NOT NULL
    GROUP BY product_id, stock_day
)
SELECT days.*,
    (quantity + sum(units_in - units_out) OVER (PARTITION BY product_id ORDER BY stock_day))::BIGINT
        AS closing_stock,
    (closing_stock * unit_price)::DECIMAL(38, 4) AS stock_value
FROM days
JOIN products USING (product_id)
