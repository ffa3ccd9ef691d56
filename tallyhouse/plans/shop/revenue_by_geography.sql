WITH homes AS (
    SELECT customer_id,
        lower(trim(country_name, ' ')) AS country, lower(trim(state_name, ' ')) AS state
    FROM customer_addresses
    WHERE country <> '' AND state <> ''
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY country, state) = 1
), placed AS (
    SELECT coalesce(country, 'unknown') AS country_name, coalesce(state, 'unknown') AS state_name,
        customer_id, unit_price * product_quantity::BIGINT AS value
    FROM (SELECT DISTINCT * FROM shop_orders WHERE product_quantity > 0)
    JOIN products USING (product_id)
    LEFT JOIN homes USING (customer_id)
)
SELECT
    CASE grouping(country_name, state_name)
        WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'total'
    END AS grain,
    country_name, state_name,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, sum(value) AS revenue
FROM placed
GROUP BY ROLLUP (country_name, state_name)
