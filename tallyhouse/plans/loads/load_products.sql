WITH names AS (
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
)
SELECT pair_number,
    CASE WHEN reject_reason IS NULL
        THEN count(*) FILTER (reject_reason IS NULL) OVER (ORDER BY pair_number)
    END AS product_id,
    * EXCLUDE (pair_number)
FROM pairs
