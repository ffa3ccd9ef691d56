WITH described AS (
    SELECT customer_id, unit_price * product_quantity::BIGINT AS value,
        2024 - year(date_of_birth) AS age,
        CASE
            WHEN age BETWEEN 0 AND 29 THEN '0-29'
            WHEN age BETWEEN 30 AND 44 THEN '30-44'
            WHEN age BETWEEN 45 AND 59 THEN '45-59'
            WHEN age BETWEEN 60 AND 120 THEN '60-120'
            ELSE 'unknown'
        END AS band,
        if(upper(rtrim(gender, ' ')) IN ('M', 'F'), upper(rtrim(gender, ' ')), 'unknown') AS letter
    FROM (SELECT DISTINCT * FROM shop_orders WHERE product_quantity > 0)
    JOIN products USING (product_id)
    JOIN customer_profiles USING (customer_id)
)
SELECT coalesce(band, 'all') AS age_band, coalesce(letter, 'all') AS gender,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, sum(value) AS revenue
FROM described
GROUP BY CUBE (band, letter)
