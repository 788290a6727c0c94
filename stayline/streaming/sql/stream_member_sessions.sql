WITH timely AS (
    FROM (SELECT DISTINCT request_seq, request_ts, kind, member_id, booking_id FROM service_requests)
    QUALIFY request_ts >= max(request_ts) OVER (ORDER BY request_seq) - INTERVAL 5 DAY
), owned AS (
    SELECT coalesce(r.member_id, b.member_id) AS member_id, request_seq, request_ts, kind
    FROM timely r LEFT JOIN service_bookings b USING (booking_id)
), paused AS (
    SELECT *, (request_ts <= lag(request_ts) OVER in_time + INTERVAL 1800 SECOND) IS NOT TRUE AS opens
    FROM owned WHERE member_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY member_id ORDER BY request_ts, request_seq)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY member_id ORDER BY request_ts, request_seq) AS session_no FROM paused
)
SELECT member_id, min(request_ts) AS session_start, max(request_ts) AS session_end, count(*) AS num_requests,
    count(*) FILTER (kind = 'BOOK') AS book_requests, count(*) FILTER (kind = 'CANCEL') AS cancel_requests
FROM numbered GROUP BY member_id, session_no
