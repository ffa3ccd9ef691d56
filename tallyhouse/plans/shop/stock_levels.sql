WITH bought AS (
    SELECT product_id, sum(quantity_purchased) AS units
    FROM (SELECT DISTINCT * FROM purchases) GROUP BY product_id
), sold AS (
    SELECT product_id, sum(product_quantity) AS units
    FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY product_id
)
SELECT product_id,
    quantity AS opening_stock,
    coalesce(bought.units, 0)::BIGINT AS units_purchased,
    coalesce(sold.units, 0)::BIGINT AS units_ordered,
    quantity + units_purchased - units_ordered AS closing_stock
FROM products
LEFT JOIN bought USING (product_id)
LEFT JOIN sold USING (product_id)
