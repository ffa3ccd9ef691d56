WITH described AS (
    SELECT date_trunc('month', booking_placement_date)::DATE AS placement_month,
        coalesce(lower(rtrim(room_type, ' ')), 'unknown') AS room_type,
        if(entry_date IS NULL, coalesce(lower(rtrim(initiator, ' ')), ''), NULL) AS cancelled_by
    FROM bookings
    LEFT JOIN rooms USING (room_id)
    LEFT JOIN room_structures USING (structure_id)
    LEFT JOIN cancelled_bookings USING (booking_id)
)
SELECT placement_month, room_type,
    count(*) AS booking_count,
    count(cancelled_by) AS cancelled,
    count(*) FILTER (cancelled_by = 'clients') AS by_clients,
    count(*) FILTER (cancelled_by = 'management') AS by_management,
    count(*) FILTER (cancelled_by NOT IN ('clients', 'management')) AS by_other,
    cancelled / booking_count AS cancel_rate
FROM described
GROUP BY placement_month, room_type
