WITH RECURSIVE stays AS (
    FROM room_bookings WHERE status IN ('CONFIRMED', 'CHECKED_IN') AND end_date > start_date
), clashes AS (
    SELECT a.booking_id, b.booking_id AS other_id
    FROM stays a JOIN stays b ON a.room_id = b.room_id AND a.booking_id <> b.booking_id
        AND a.start_date < b.end_date AND b.start_date < a.end_date
), linked AS (
    FROM clashes
    UNION
    SELECT linked.booking_id, clashes.other_id FROM linked JOIN clashes ON clashes.booking_id = linked.other_id
)
SELECT linked.booking_id, room_id,
    (SELECT count(*) FROM clashes c WHERE c.booking_id = linked.booking_id) AS overlap_count,
    min(other_id) AS group_id, count(*) AS group_size, min(start_date) AS group_start, max(end_date) AS group_end
FROM linked JOIN stays ON stays.booking_id = other_id
GROUP BY linked.booking_id, room_id
