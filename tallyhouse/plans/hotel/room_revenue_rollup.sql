WITH stays AS (
    SELECT date_trunc('month', entry_date)::DATE AS entry_month,
        lower(rtrim(room_type, ' ')) AS room_type,
        client_id, day_price, (exit_date::DATE - entry_date::DATE) AS stay_nights
    FROM bookings
    JOIN rooms USING (room_id)
    JOIN room_structures USING (structure_id)
    WHERE entry_date < exit_date
)
SELECT
    CASE grouping(entry_month, room_type)
        WHEN 0 THEN 'month_type' WHEN 1 THEN 'month' ELSE 'total'
    END AS grain,
    entry_month, room_type,
    count(*) AS booking_count,
    count(DISTINCT client_id) AS client_count,
    sum(stay_nights)::BIGINT AS nights,
    sum(day_price * stay_nights) AS revenue
FROM stays
GROUP BY ROLLUP (entry_month, room_type)
