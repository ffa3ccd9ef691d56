SELECT payments.*,
    (day_price * (exit_date::DATE - entry_date::DATE))::DECIMAL(19, 4) AS booking_total_cost,
    (booking_total_cost - amount_paid)::DECIMAL(19, 4) AS deficit
FROM (SELECT DISTINCT * FROM booking_payments) AS payments
LEFT JOIN bookings USING (booking_id)
LEFT JOIN rooms USING (room_id)
LEFT JOIN room_structures USING (structure_id)
