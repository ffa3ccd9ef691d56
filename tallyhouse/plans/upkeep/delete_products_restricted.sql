WITH usage AS (
    SELECT product_id,
        (SELECT count(DISTINCT order_id) FROM shop_orders WHERE product_id = p.product_id)
            AS ordered,
        (SELECT count(DISTINCT transaction_id) FROM purchases WHERE product_id = p.product_id)
            AS purchased
    FROM products AS p
)
SELECT product_id,
    if(ordered > 0, 'refused', 'deleted') AS outcome,
    ordered AS blocking_orders,
    if(ordered > 0, 0, purchased) AS purchases_detached
FROM usage
