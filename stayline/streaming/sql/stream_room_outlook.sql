WITH days AS (
    SELECT unnest(range(TIMESTAMP '2025-09-10', TIMESTAMP '2025-10-10', INTERVAL 1 DAY)) AS day
), held AS (
    SELECT day, new_start_date >= day AS arrives,
        date_diff('second', greatest(new_start_date, day), least(new_end_date, day + INTERVAL 1 DAY)) AS seconds
    FROM (FROM room_audit QUALIFY audit_id = max(audit_id) OVER (PARTITION BY booking_id))
    JOIN days ON new_end_date > day AND new_start_date < day + INTERVAL 1 DAY
    WHERE action <> 'DELETE' AND new_status IN ('CONFIRMED', 'CHECKED_IN') AND new_end_date > new_start_date
)
SELECT day::DATE AS stay_date, count(seconds) AS num_bookings, coalesce(sum(seconds), 0) / 86400 AS booked_nights,
    count(*) FILTER (arrives) AS arrivals
FROM days LEFT JOIN held USING (day)
GROUP BY day
