SELECT order_date::DATE AS order_day,
    coalesce(nullif(lower(trim(payment_means, ' ')), ''), 'unknown') AS payment_means,
    count(*) AS order_count,
    sum(product_quantity)::BIGINT AS units,
    sum(unit_price * product_quantity::BIGINT) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders WHERE product_quantity > 0 AND order_date IS NOT NULL)
JOIN products USING (product_id)
GROUP BY ALL
