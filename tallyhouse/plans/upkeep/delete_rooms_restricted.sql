WITH booked AS (FROM rooms SEMI JOIN bookings USING (room_id))
SELECT 'rooms' AS table_name, room_id AS row_id,
    if(room_id IN (SELECT room_id FROM booked), 'refused', 'deleted') AS outcome
FROM rooms
UNION ALL
SELECT 'room_structures', structure_id,
    if(structure_id IN (SELECT structure_id FROM booked), 'refused', 'deleted')
FROM room_structures
