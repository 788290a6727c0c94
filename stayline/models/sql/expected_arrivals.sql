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
), standing AS (
    SELECT booking_id, room_type, start_date, least(created_at, TIMESTAMP '2025-09-10 12:00:00') AS made
    FROM room_bookings b JOIN rooms USING (room_id)
    WHERE b.status = 'CONFIRMED' AND start_date > TIMESTAMP '2025-09-10 12:00:00' AND start_date < DATE '2025-10-10'
), chances AS (
    SELECT booking_id, b.room_type, start_date, coalesce(product(1 - num_cancelled / at_risk), 1) AS chance
    FROM standing b LEFT JOIN steps s ON b.room_type = s.room_type
        AND days_since_booking > floor(epoch(TIMESTAMP '2025-09-10 12:00:00' - made) / 86400)
        AND days_since_booking <= floor(epoch(start_date - made) / 86400)
    GROUP BY ALL
)
SELECT room_type, start_date::DATE AS arrival_date, count(*) AS num_booked, sum(chance) AS num_expected,
    sqrt(sum(chance * (1 - chance))) AS std_dev
FROM chances
GROUP BY ALL
