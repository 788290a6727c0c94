WITH stays AS (
    SELECT room_type, start_date, end_date,
        (SELECT coalesce(sum(amount), 0) FROM room_payments p WHERE p.booking_id = b.booking_id)::DOUBLE AS paid
    FROM room_bookings b JOIN rooms USING (room_id)
    WHERE b.status <> 'CANCELLED' AND end_date > start_date
), days AS (
    SELECT *, date_diff('second', greatest(start_date, day), least(end_date, day + INTERVAL 1 DAY)) AS seconds
    FROM (SELECT *, unnest(range(start_date::DATE::TIMESTAMP, end_date, INTERVAL 1 DAY)) AS day FROM stays)
)
SELECT room_type, day::DATE AS stay_date, num_rooms, sum(seconds) / 86400 AS booked_nights,
    sum(paid * seconds / date_diff('second', start_date, end_date)) AS revenue,
    100 * booked_nights / num_rooms AS occupancy_pct, revenue / booked_nights AS avg_nightly_rate
FROM days JOIN (SELECT room_type, count(*) AS num_rooms FROM rooms GROUP BY ALL) USING (room_type)
GROUP BY room_type, day, num_rooms
