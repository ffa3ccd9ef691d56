WITH revenues AS (
    SELECT product_id,
        coalesce(sum(greatest(unit_price, 0) * product_quantity::BIGINT), 0) AS revenue
    FROM products
    LEFT JOIN (SELECT DISTINCT * FROM shop_orders WHERE product_quantity > 0) USING (product_id)
    GROUP BY product_id
)
SELECT product_id, revenue,
    row_number() OVER ranking AS place,
    sum(revenue) OVER ranking - revenue AS revenue_before,
    CASE
        WHEN revenue_before * 5 < sum(revenue) OVER () * 4 THEN 'A'
        WHEN revenue_before * 20 < sum(revenue) OVER () * 19 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM revenues
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
