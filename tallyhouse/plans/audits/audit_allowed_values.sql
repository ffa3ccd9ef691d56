WITH coded(table_name, column_name, found_value, listed) AS (
    SELECT 'room_structures', 'room_type', room_type, ['single', 'double', 'mega', 'enterprise']
    FROM room_structures
    UNION ALL
    SELECT 'rooms', 'floor_location', floor_location, ['first-floor', 'last-floor'] FROM rooms
    UNION ALL
    SELECT 'cancelled_bookings', 'initiator', initiator, ['clients', 'management']
    FROM cancelled_bookings
    UNION ALL
    SELECT 'customer_profiles', 'gender', gender, ['m', 'f'] FROM customer_profiles
)
SELECT table_name, column_name, found_value, count(*) AS row_count,
    found_value IS NULL OR list_contains(listed, lower(rtrim(found_value, ' '))) AS allowed
FROM coded
GROUP BY ALL
