WITH leaving AS (
    SELECT request_seq, request_ts, member_id
    FROM (SELECT DISTINCT * FROM service_requests) r JOIN service_members m USING (member_id)
    WHERE kind = 'STATUS' AND r.status IN ('ACTIVE', 'INACTIVE', 'SUSPENDED')
    QUALIFY r.status = 'INACTIVE'
        AND coalesce(lag(r.status) OVER (PARTITION BY member_id ORDER BY request_seq), m.status) <> 'INACTIVE'
), cancelled AS (
    SELECT booking_id, member_id, request_seq, request_ts AS updated_at,
        'Auto-cancel due to member deactivation on ' || request_ts::DATE AS cancellation_reason
    FROM service_bookings JOIN leaving USING (member_id)
    WHERE status IN ('PENDING', 'CONFIRMED') AND start_time > request_ts
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY booking_id)
)
SELECT booking_id, b.member_id, start_time, end_time, if(request_seq IS NULL, status, 'CANCELLED') AS status,
    coalesce(c.cancellation_reason, b.cancellation_reason) AS cancellation_reason, created_at,
    coalesce(c.updated_at, b.updated_at) AS updated_at
FROM service_bookings b LEFT JOIN cancelled c USING (booking_id)
