WITH bought AS (
    SELECT product_id, sum(quantity_purchased) AS units
    FROM (SELECT DISTINCT * FROM purchases) GROUP BY product_id
), sold AS (
    SELECT product_id, sum(product_quantity) AS units
    FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY product_id
), recent AS (
    SELECT product_id, sum(product_quantity) AS units
    FROM (SELECT DISTINCT * FROM shop_orders)
    WHERE product_quantity > 0 AND order_date::DATE BETWEEN '2023-12-31' AND '2024-01-27'
    GROUP BY product_id
)
SELECT product_id,
    (quantity + coalesce(bought.units, 0) - coalesce(sold.units, 0))::BIGINT AS stock,
    coalesce(recent.units, 0)::BIGINT AS recent_units,
    (recent_units + 1) // 2 - stock AS units_to_buy,
    (units_to_buy * unit_price)::DECIMAL(38, 4) AS cost
FROM products
LEFT JOIN bought USING (product_id)
LEFT JOIN sold USING (product_id)
LEFT JOIN recent USING (product_id)
WHERE units_to_buy > 0
