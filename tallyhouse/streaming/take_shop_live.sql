WITH proposed AS (
    SELECT customer_id, 1 + row_number() OVER (ORDER BY customer_id) AS product_id,
        CASE WHEN customer_id BETWEEN 100 AND 130 THEN 3 ELSE 2 END AS units
    FROM customer_profiles
), starters AS (
    SELECT 99 + row_number() OVER (ORDER BY customer_id) AS id, product_id, units
    FROM proposed SEMI JOIN products USING (product_id)
), moves (is_order, product_id, units, clashes) AS (
    SELECT true, product_id, units, false FROM starters
    UNION ALL
    SELECT false, product_id, units, false FROM starters
    UNION ALL
    SELECT false, product_id, quantity_purchased, transaction_id IN (SELECT id FROM starters)
    FROM (SELECT DISTINCT * FROM purchases)
    WHERE quantity_purchased BETWEEN -32768 AND 32767
    UNION ALL
    SELECT true, product_id, product_quantity, order_id IN (SELECT id FROM starters)
    FROM (SELECT DISTINCT * FROM shop_orders) SEMI JOIN customer_profiles USING (customer_id)
    WHERE product_quantity BETWEEN -32768 AND 32767
        AND (length(rtrim(payment_means, ' ')) > 20 OR order_date >= delivery_date) IS NOT TRUE
)
SELECT product_id, quantity AS opening_stock,
    count(*) FILTER (is_order AND NOT clashes) AS order_count,
    coalesce(sum(units) FILTER (is_order AND NOT clashes), 0)::BIGINT AS units_ordered,
    count(*) FILTER (NOT is_order AND NOT clashes) AS purchase_count,
    coalesce(sum(units) FILTER (NOT is_order AND NOT clashes), 0)::BIGINT AS units_purchased,
    count(*) FILTER (is_order AND clashes) AS order_clashes,
    count(*) FILTER (NOT is_order AND clashes) AS purchase_clashes,
    quantity + units_purchased - units_ordered AS stock
FROM products LEFT JOIN moves USING (product_id)
GROUP BY product_id, quantity
