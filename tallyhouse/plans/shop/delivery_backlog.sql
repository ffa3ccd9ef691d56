WITH counted AS (
    SELECT order_date::DATE AS placed_on, delivery_date::DATE AS delivered_on,
        count(*) AS orders, sum(unit_price * product_quantity::BIGINT) AS value
    FROM (SELECT DISTINCT * FROM shop_orders WHERE order_date < delivery_date)
    LEFT JOIN products USING (product_id)
    GROUP BY placed_on, delivered_on
), days AS (
    SELECT unnest(generate_series(min(placed_on), DATE '2024-01-28', INTERVAL 1 DAY))::DATE
        AS report_day
    FROM counted
)
SELECT report_day,
    sum(if(placed_on = report_day, orders, 0))::BIGINT AS placed,
    sum(if(delivered_on = report_day, orders, 0))::BIGINT AS delivered,
    sum(if(delivered_on > report_day, orders, 0))::BIGINT AS open_orders,
    coalesce(sum(value) FILTER (delivered_on > report_day), 0) AS open_value
FROM days
LEFT JOIN counted ON report_day BETWEEN placed_on AND delivered_on
GROUP BY report_day
