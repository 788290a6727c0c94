WITH dates AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-09-01', INTERVAL 1 MONTH)) AS day
), states AS (
    SELECT *, date_diff('second', greatest(new_start_date, day), least(new_end_date, day + INTERVAL 30 DAY)) AS seconds
    FROM dates JOIN room_audit ON action_ts < day
    QUALIFY audit_id = max(audit_id) OVER (PARTITION BY day, booking_id)
), fates AS (
    SELECT booking_id, arg_max(coalesce(action = 'DELETE' OR new_status = 'CANCELLED', false), audit_id) AS lost
    FROM room_audit
    WHERE action_ts IS NOT NULL
    GROUP BY booking_id
), held AS (
    FROM states JOIN fates USING (booking_id)
    WHERE action <> 'DELETE'
        AND new_status IN ('CONFIRMED', 'CHECKED_IN') AND new_end_date > new_start_date AND seconds > 0
)
SELECT day::DATE AS as_of_date, count(booking_id) AS num_bookings, coalesce(sum(seconds), 0) / 86400 AS booked_nights,
    count(*) FILTER (lost) AS later_cancelled
FROM dates LEFT JOIN held USING (day)
GROUP BY day
