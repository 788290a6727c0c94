WITH pairs AS (
    SELECT request_seq, wish.room_id, other.room_id AS other_id, other.base_rate, other.capacity >= num_guests AS fits,
        EXISTS (
            FROM room_bookings stay
            WHERE stay.room_id = other.room_id AND stay.status IN ('CONFIRMED', 'CHECKED_IN')
                AND wish.start_date < stay.end_date AND stay.start_date < wish.end_date
        ) AS blocked
    FROM (SELECT DISTINCT * FROM room_requests WHERE kind = 'BOOK' AND end_date > start_date AND num_guests >= 1) wish
    JOIN rooms own USING (room_id)
    JOIN rooms other ON other.room_type = own.room_type
)
SELECT request_seq, room_id, count(*) FILTER (fits AND NOT blocked) AS free_rooms,
    first(other_id ORDER BY base_rate, other_id) FILTER (fits AND NOT blocked) AS best_room_id,
    min(base_rate) FILTER (fits AND NOT blocked) AS best_rate
FROM pairs
GROUP BY request_seq, room_id
HAVING bool_or(blocked AND other_id = room_id)
