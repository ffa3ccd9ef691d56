WITH staged AS (
    SELECT customer_id, 1 + row_number() OVER (ORDER BY customer_id) AS product_id,
        if(customer_id BETWEEN 100 AND 130, 3, 2) AS product_quantity
    FROM customer_profiles
), checked AS (
    SELECT *, if(quantity IS NULL, 'unknown_product', NULL) AS reject_reason
    FROM staged
    LEFT JOIN products USING (product_id)
)
SELECT customer_id,
    CASE WHEN reject_reason IS NULL
        THEN 99 + count(*) FILTER (reject_reason IS NULL) OVER (ORDER BY customer_id)
    END AS order_id,
    product_id, product_quantity, 'Transfer' AS payment_means,
    TIMESTAMP '2024-01-21 10:30:00' AS order_date,
    TIMESTAMP '2024-02-11 10:30:00' AS delivery_date,
    quantity - product_quantity AS stock_left,
    reject_reason
FROM checked
