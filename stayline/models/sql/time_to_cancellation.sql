WITH followed AS (
    SELECT room_type, b.status, created_at, least(start_date, TIMESTAMP '2025-09-10 12:00:00') AS horizon,
        (SELECT min(action_ts) FROM room_audit a WHERE a.booking_id = b.booking_id AND new_status = 'CANCELLED') AS cut
    FROM room_bookings b JOIN rooms USING (room_id)
), lifetimes AS (
    SELECT room_type, (cut <= horizon) IS TRUE AS cancelled,
        greatest(floor(epoch(IF(cancelled, cut, horizon) - created_at) / 86400), 0)::INT AS days_since_booking
    FROM followed WHERE created_at <= horizon AND (cut IS NOT NULL OR status IS DISTINCT FROM 'CANCELLED')
), steps AS (
    SELECT room_type, days_since_booking,
        sum(count(*)) OVER (PARTITION BY room_type ORDER BY days_since_booking DESC)::BIGINT AS at_risk,
        count(*) FILTER (cancelled) AS num_cancelled, count(*) FILTER (NOT cancelled) AS num_censored
    FROM lifetimes GROUP BY room_type, days_since_booking
)
SELECT *, product(1 - num_cancelled / at_risk) OVER (PARTITION BY room_type ORDER BY days_since_booking) AS survival
FROM steps
