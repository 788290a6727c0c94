WITH clipped AS (
    SELECT room_id, greatest(date_diff('second',
        greatest(start_date, TIMESTAMP '2025-09-01'), least(end_date, TIMESTAMP '2025-09-30')), 0) AS seconds
    FROM room_bookings
)
SELECT room_type, count(DISTINCT room_id) AS num_rooms, 29 AS period_days,
    coalesce(sum(seconds), 0) / 86400 AS booked_nights, 100 * booked_nights / (29 * num_rooms) AS occupancy_pct
FROM rooms LEFT JOIN clipped USING (room_id)
GROUP BY room_type
