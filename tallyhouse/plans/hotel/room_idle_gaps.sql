SELECT room_id, gap_start, gap_end, (gap_end::DATE - gap_start::DATE)::INT AS idle_nights
FROM (
    SELECT room_id, entry_date AS gap_end,
        max(exit_date) OVER (
            PARTITION BY room_id ORDER BY entry_date, booking_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS gap_start
    FROM bookings SEMI JOIN rooms USING (room_id)
    WHERE entry_date < exit_date
)
WHERE gap_start < gap_end
