SELECT bookings.*,
    CASE
        WHEN entry_date IS NULL THEN 'Cancelled'
        WHEN TIMESTAMP '2024-01-28 10:30:00' < entry_date THEN 'Pending'
        WHEN exit_date IS NULL THEN NULL
        WHEN TIMESTAMP '2024-01-28 10:30:00' <= exit_date THEN 'In-course'
        ELSE 'Done'
    END AS booking_status,
    (exit_date::DATE - entry_date::DATE)::INT AS nights,
    day_price,
    (day_price * nights)::DECIMAL(19, 4) AS booking_total_cost
FROM bookings
LEFT JOIN rooms USING (room_id)
LEFT JOIN room_structures USING (structure_id)
