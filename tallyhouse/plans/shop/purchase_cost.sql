SELECT DISTINCT transaction_id, product_id, quantity_purchased,
    unit_price AS cost_price,
    (unit_price * quantity_purchased::BIGINT)::DECIMAL(19, 4) AS total_cost
FROM purchases
LEFT JOIN products USING (product_id)
