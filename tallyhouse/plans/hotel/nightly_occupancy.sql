WITH typed AS (
    SELECT room_id, day_price, lower(rtrim(room_type, ' ')) AS room_type,
        count(*) OVER (PARTITION BY lower(rtrim(room_type, ' '))) AS rooms_total
    FROM rooms
    JOIN room_structures USING (structure_id)
), nights AS (
    SELECT room_id, unnest(range(entry_date::DATE, exit_date::DATE, INTERVAL 1 DAY))::DATE AS night
    FROM bookings
)
SELECT night, room_type,
    count(*) AS bookings_in_house,
    count(DISTINCT room_id) AS rooms_occupied,
    rooms_total,
    rooms_occupied / rooms_total AS occupancy,
    sum(day_price) AS revenue
FROM nights
JOIN typed USING (room_id)
GROUP BY night, room_type, rooms_total
