WITH valid AS (
    SELECT DISTINCT * FROM booking_updates
    WHERE booking_id IN (SELECT booking_id FROM bookings)
        AND room_id IN (SELECT room_id FROM rooms)
        AND client_id IN (SELECT contact_id FROM contacts)
        AND (entry_date >= exit_date) IS NOT TRUE
), updated AS (
    SELECT booking_id, room_id, client_id, entry_date, exit_date FROM valid
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC, update_id DESC) = 1
    UNION ALL
    SELECT booking_id, room_id, client_id, entry_date, exit_date
    FROM bookings ANTI JOIN valid USING (booking_id)
), paid AS (
    SELECT booking_id, count(*) AS payments, sum(amount_paid) AS received
    FROM (SELECT DISTINCT * FROM booking_payments)
    WHERE (client_id IS NULL OR client_id IN (SELECT contact_id FROM contacts))
        AND (amount_paid <= 0) IS NOT TRUE
    GROUP BY booking_id
), judged AS (
    SELECT *, (payments IS NULL AND entry_date::DATE <= DATE '2024-01-28') IS TRUE AS swept
    FROM updated LEFT JOIN paid USING (booking_id)
), closed AS (
    SELECT * REPLACE (
        CASE WHEN NOT swept THEN entry_date END AS entry_date,
        CASE WHEN NOT swept THEN exit_date END AS exit_date)
    FROM judged
), costed AS (
    SELECT *, day_price * (exit_date::DATE - entry_date::DATE) AS cost
    FROM closed LEFT JOIN rooms USING (room_id) LEFT JOIN room_structures USING (structure_id)
)
SELECT booking_id, room_id, client_id, entry_date, exit_date, swept,
    CASE
        WHEN booking_id IN (SELECT booking_id FROM cancelled_bookings) THEN 'earlier'
        WHEN booking_id IN (SELECT booking_id FROM valid WHERE entry_date IS NULL) THEN 'update'
        WHEN swept THEN 'sweep'
    END AS logged_by,
    CASE
        WHEN entry_date IS NULL THEN 'Cancelled'
        WHEN TIMESTAMP '2024-01-28 10:30:00' < entry_date THEN 'Pending'
        WHEN TIMESTAMP '2024-01-28 10:30:00' <= exit_date THEN 'In-course'
        WHEN exit_date IS NOT NULL THEN 'Done'
    END AS booking_status,
    TRY_CAST(cost AS DECIMAL(19, 4)) AS total_cost,
    coalesce(received, 0)::DECIMAL(38, 4) AS total_paid,
    (CASE WHEN entry_date IS NULL THEN 0 ELSE cost END - total_paid)::DECIMAL(38, 4) AS balance
FROM costed
