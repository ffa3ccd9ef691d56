WITH members AS (
    SELECT customer_id, date_trunc('month', sign_up_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_profiles
)
SELECT cohort_month,
    date_diff('month', cohort_month, order_date::DATE)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention
FROM shop_orders
JOIN members USING (customer_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
