SELECT DISTINCT shop_orders.*,
    (unit_price * product_quantity::BIGINT)::DECIMAL(19, 4) AS order_cost,
    CASE
        WHEN TIMESTAMP '2024-01-28 10:30:00' < delivery_date THEN 'Pending'
        WHEN delivery_date::DATE = DATE '2024-01-28' THEN 'In-Transit'
        ELSE 'Delivered'
    END AS order_status
FROM shop_orders
LEFT JOIN products USING (product_id)
