SELECT booking_id,
    entry_date::DATE AS entry_day,
    date_diff('day', booking_placement_date::DATE, entry_day)::INT AS lead_days,
    date_diff('month', booking_placement_date::DATE, entry_day)::INT AS lead_months,
    date_diff('year', booking_placement_date::DATE, entry_day)::INT AS lead_years,
    lead_days = 0 AS same_day
FROM bookings
WHERE booking_placement_date IS NOT NULL AND entry_date IS NOT NULL
