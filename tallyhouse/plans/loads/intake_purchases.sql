SELECT product_id, product_name, unit_price,
    count(transaction_id) AS purchase_count,
    coalesce(sum(quantity_purchased), 0)::BIGINT AS units_added,
    products.quantity + units_added AS quantity
FROM products
LEFT JOIN (
    SELECT DISTINCT * FROM purchases WHERE quantity_purchased BETWEEN -32768 AND 32767
) USING (product_id)
GROUP BY product_id, product_name, unit_price, products.quantity
