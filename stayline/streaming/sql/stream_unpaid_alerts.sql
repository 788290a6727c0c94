WITH arrivals AS (
    SELECT request_seq, request_ts FROM room_requests UNION ALL SELECT request_seq, request_ts FROM room_changes
), cutoffs AS (
    SELECT request_seq, max(max(request_ts)) OVER earlier - INTERVAL 5 DAY AS cutoff
    FROM arrivals GROUP BY request_seq
    WINDOW earlier AS (ORDER BY request_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), check_ins AS (
    SELECT DISTINCT request_seq, booking_id, member_id, room_id, request_ts AS checked_in_at,
        request_ts + INTERVAL 24 HOUR AS due_at
    FROM room_changes JOIN cutoffs USING (request_seq)
    WHERE op = 'UPDATE' AND status = 'CHECKED_IN' AND (request_ts < cutoff) IS NOT TRUE
        AND booking_id IN (SELECT booking_id FROM room_bookings)
), calls AS (
    SELECT booking_id, request_ts
    FROM room_requests JOIN cutoffs USING (request_seq) JOIN room_bookings USING (booking_id)
    WHERE kind = 'PAY' AND (request_ts < cutoff) IS NOT TRUE AND status IS DISTINCT FROM 'CANCELLED'
        AND coalesce(method, '') IN ('', 'CARD', 'CASH', 'TRANSFER', 'VOUCHER')
        AND round(amount, 2) > 0 AND round(amount, 2) < 100000000
)
FROM check_ins c
WHERE due_at < (SELECT max(request_ts) FROM arrivals)
    AND NOT EXISTS (FROM room_payments p WHERE p.booking_id = c.booking_id AND amount > 0)
    AND NOT EXISTS (FROM calls p WHERE p.booking_id = c.booking_id AND request_ts <= due_at)
