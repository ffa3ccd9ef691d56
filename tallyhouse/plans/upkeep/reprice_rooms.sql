SELECT booking_id, structure_id,
    (day_price * (exit_date::DATE - entry_date::DATE))::DECIMAL(19, 4) AS old_cost,
    (round(day_price * 1.1, 4) * (exit_date::DATE - entry_date::DATE))::DECIMAL(19, 4) AS new_cost,
    (new_cost - old_cost)::DECIMAL(19, 4) AS cost_change
FROM bookings
JOIN rooms USING (room_id)
JOIN room_structures USING (structure_id)
WHERE lower(rtrim(room_type, ' ')) IN ('mega', 'enterprise') AND cost_change <> 0
