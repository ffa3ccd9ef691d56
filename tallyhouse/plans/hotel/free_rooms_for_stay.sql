WITH offers AS (
    SELECT midnight::DATE AS arrival_day, lower(rtrim(room_type, ' ')) AS room_type,
        room_id, day_price,
        NOT EXISTS (
            FROM bookings
            WHERE bookings.room_id = rooms.room_id AND entry_date < exit_date
                AND entry_date < midnight + INTERVAL 59 HOURS
                AND exit_date > midnight + INTERVAL 14 HOURS
        ) AS free
    FROM rooms
    JOIN room_structures USING (structure_id),
        generate_series(DATE '2024-01-29', DATE '2024-02-25', INTERVAL 1 DAY) AS days(midnight)
    WHERE day_price > 0
)
SELECT arrival_day, room_type,
    count(*) FILTER (free) AS free_rooms,
    first(room_id ORDER BY day_price, room_id) FILTER (free) AS cheapest_room_id,
    min(day_price) FILTER (free) AS day_price
FROM offers
GROUP BY arrival_day, room_type
