SELECT room_id, floor_location, room_type, day_price, number_of_occupants,
    room_length::BIGINT * room_breadth AS floor_area,
    room_id IN (SELECT room_id FROM bookings) AS has_booking
FROM rooms
LEFT JOIN room_structures USING (structure_id)
