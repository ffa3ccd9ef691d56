WITH habits AS (
    SELECT customer_id,
        (DATE '2024-01-28' - max(order_date)::DATE)::INT AS recency_days,
        count(*) AS order_count,
        sum(unit_price * product_quantity::BIGINT) AS spend
    FROM (SELECT DISTINCT * FROM shop_orders WHERE product_quantity > 0 AND order_date IS NOT NULL)
    JOIN products USING (product_id)
    JOIN customer_profiles USING (customer_id)
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM habits
