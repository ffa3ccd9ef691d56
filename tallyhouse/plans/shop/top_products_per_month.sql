WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, product_id,
        sum(product_quantity)::BIGINT AS units,
        sum(unit_price * product_quantity::BIGINT) AS revenue
    FROM (SELECT DISTINCT * FROM shop_orders WHERE product_quantity > 0 AND order_date IS NOT NULL)
    JOIN products USING (product_id)
    GROUP BY order_month, product_id
)
SELECT this.order_month,
    row_number() OVER (
        PARTITION BY this.order_month ORDER BY this.revenue DESC, this.product_id
    )::INT AS place,
    this.product_id, this.units, this.revenue,
    coalesce(earlier.revenue, 0) AS previous_revenue
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.product_id = this.product_id
    AND earlier.order_month = this.order_month - INTERVAL 1 MONTH
QUALIFY place <= 10
