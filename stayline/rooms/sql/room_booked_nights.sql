WITH clipped AS (
    SELECT room_id, greatest(date_diff('second',
        greatest(start_date, TIMESTAMP '2025-09-01'), least(end_date, TIMESTAMP '2025-09-30')), 0) AS seconds
    FROM room_bookings
)
SELECT room_type, room_id, room_number, coalesce(sum(seconds), 0) / 86400 AS booked_nights
FROM rooms LEFT JOIN clipped USING (room_id)
GROUP BY ALL
