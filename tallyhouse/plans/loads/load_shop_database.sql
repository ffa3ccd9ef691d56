WITH people AS (
    SELECT customer_id AS source_id, first_name, middle_name, last_name, gender, date_of_birth,
        phone_number, email_address
    FROM customer_profiles
    JOIN contacts USING (contact_id)
    UNION ALL
    SELECT customer_id AS source_id,
        contacts.last_name AS first_name, middle_name, contacts.first_name AS last_name,
        gender, date_of_birth + INTERVAL 1 YEAR AS date_of_birth,
        phone_number, '1' || coalesce(email_address, '') AS email_address
    FROM customer_profiles
    JOIN contacts USING (contact_id)
), checked AS (
    SELECT
        CASE
            WHEN first_name IS NULL OR last_name IS NULL OR gender IS NULL OR date_of_birth IS NULL
                OR phone_number IS NULL OR email_address IS NULL THEN 'missing'
            WHEN length(rtrim(first_name, ' ')) > 20 OR length(rtrim(middle_name, ' ')) > 20
                OR length(rtrim(last_name, ' ')) > 20 OR length(rtrim(phone_number, ' ')) > 30
                OR length(rtrim(email_address, ' ')) > 40 THEN 'too_long'
            WHEN upper(rtrim(gender, ' ')) NOT IN ('M', 'F') THEN 'gender'
        END AS reject_reason
    FROM people
), buyers AS (
    SELECT row_number() OVER () AS customer_id FROM checked WHERE reject_reason IS NULL
), streets AS (
    SELECT c_custkey AS source_id, row_number() OVER (ORDER BY c_custkey) AS customer_id,
        c_name AS street_address, c_mktsegment AS city, n_name AS state_name, r_name AS country_name
    FROM customer
    JOIN nation ON n_nationkey = c_nationkey
    JOIN region ON r_regionkey = n_regionkey
), homes AS (
    SELECT customer_id
    FROM streets
    JOIN buyers USING (customer_id)
    WHERE length(rtrim(street_address, ' ')) <= 50 AND length(rtrim(city, ' ')) <= 30
        AND length(rtrim(state_name, ' ')) <= 40 AND length(rtrim(country_name, ' ')) <= 50
), names AS (
    SELECT row_number() OVER (ORDER BY p_partkey) AS pair_number, p_name AS product_name FROM part
), prices AS (
    SELECT
        row_number() OVER (ORDER BY l_partkey NULLS FIRST, unit_price NULLS FIRST) AS pair_number,
        unit_price, count(l_partkey) AS line_count
    FROM (
        SELECT l_partkey, TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(19, 4)) AS unit_price
        FROM lineitem
    )
    GROUP BY l_partkey, unit_price
), pairs AS (
    SELECT *, 99 + pair_number AS quantity,
        CASE
            WHEN product_name IS NULL OR unit_price IS NULL THEN 'missing'
            WHEN length(rtrim(product_name, ' ')) > 50 THEN 'too_long'
        END AS reject_reason
    FROM names JOIN prices USING (pair_number)
), goods AS (
    SELECT row_number() OVER (ORDER BY pair_number) AS product_id, quantity
    FROM pairs
    WHERE reject_reason IS NULL
), starters AS (
    SELECT 99 + row_number() OVER () AS id, if(customer_id BETWEEN 100 AND 130, 3, 2) AS quantity
    FROM buyers
    WHERE customer_id + 1 IN (SELECT product_id FROM goods)
)
SELECT 'customers' AS table_name, count(*) AS row_count,
    min(customer_id) AS min_id, max(customer_id) AS max_id, NULL::BIGINT AS units
FROM buyers
UNION ALL
SELECT 'addresses', count(*), min(customer_id), max(customer_id), NULL FROM homes
UNION ALL
SELECT 'products', count(*), min(product_id), max(product_id), sum(quantity)::BIGINT FROM goods
UNION ALL
SELECT unnest(['orders', 'order_snapshot', 'purchases']),
    count(*), min(id), max(id), sum(quantity)::BIGINT
FROM starters
