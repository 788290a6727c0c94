WITH stays AS (
    FROM room_bookings WHERE status IN ('CONFIRMED', 'CHECKED_IN') AND end_date > start_date
), openings AS (
    SELECT room_id, TIMESTAMP '2025-09-10' AS gap_start FROM rooms
    UNION
    SELECT room_id, end_date FROM stays WHERE end_date > TIMESTAMP '2025-09-10' AND end_date < TIMESTAMP '2025-10-10'
), gaps AS (
    SELECT room_id, gap_start, least(TIMESTAMP '2025-10-10',
        (SELECT min(start_date) FROM stays s WHERE s.room_id = o.room_id AND start_date > gap_start)) AS gap_end
    FROM openings o
    WHERE NOT EXISTS (FROM stays s WHERE s.room_id = o.room_id AND start_date <= gap_start AND gap_start < end_date)
)
SELECT room_id, room_type, gap_start, gap_end, date_diff('second', gap_start, gap_end) / 86400 AS free_days
FROM gaps JOIN rooms USING (room_id)
