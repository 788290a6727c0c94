WITH parts AS (
    SELECT day, greatest(start_time, day) AS since, least(end_time, day + INTERVAL 1 DAY) AS until
    FROM (
        SELECT *, unnest(range(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS day
        FROM service_bookings
        WHERE status IN ('PENDING', 'CONFIRMED', 'COMPLETED') AND end_time > start_time
    )
), loads AS (
    SELECT day, moment, count(*) AS bookings
    FROM (SELECT DISTINCT day, since AS moment FROM parts) JOIN parts USING (day)
    WHERE since <= moment AND moment < until
    GROUP BY ALL
)
SELECT day::DATE AS load_date, max(bookings) AS peak_bookings, first(moment ORDER BY bookings DESC, moment) AS peak_at,
    (SELECT sum(date_diff('second', since, until)) / 3600 FROM parts WHERE parts.day = loads.day) AS booked_hours
FROM loads
GROUP BY day
