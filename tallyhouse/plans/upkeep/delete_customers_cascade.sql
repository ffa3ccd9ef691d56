WITH lapsed AS (
    SELECT customer_id AS lapsed_id
    FROM customer_profiles
    ANTI JOIN (FROM shop_orders WHERE order_date >= '2023-01-28') USING (customer_id)
    WHERE sign_up_date < '2023-01-28'
), remaining(table_name, customer_id) AS (
    SELECT 'customer_profiles', customer_id
    FROM customer_profiles ANTI JOIN lapsed ON lapsed_id = customer_id
    UNION ALL
    SELECT 'shop_orders', customer_id
    FROM (SELECT DISTINCT * FROM shop_orders) ANTI JOIN lapsed ON lapsed_id = customer_id
    UNION ALL
    SELECT 'customer_addresses', if(lapsed_id IS NULL, customer_id, NULL)
    FROM customer_addresses LEFT JOIN lapsed ON lapsed_id = customer_id
)
SELECT *, count(*) AS row_count FROM remaining GROUP BY ALL
