WITH checked AS (
    SELECT DISTINCT request_seq, request_ts, booking_id, reason AS given_reason,
        CASE WHEN b.status IS NULL THEN 'booking_not_found' WHEN b.status = 'CANCELLED' THEN 'already_cancelled'
            WHEN b.status = 'COMPLETED' THEN 'already_completed' WHEN b.start_time <= request_ts THEN 'already_started'
            WHEN strlen(reason) > 4000 THEN 'too_long' END AS fault
    FROM service_requests LEFT JOIN service_bookings b USING (booking_id)
    WHERE kind = 'CANCEL'
), cancellations AS (
    SELECT *, if(min(request_seq) FILTER (fault IS NULL) OVER (PARTITION BY booking_id) < request_seq,
        'already_cancelled', fault) AS reason
    FROM checked
)
SELECT request_seq, reason IS NULL AS accepted,
    CASE WHEN reason = 'booking_not_found' THEN -20004 WHEN reason = 'too_long' THEN -12899
        WHEN reason IS NOT NULL THEN -20003 END AS error_code,
    reason, booking_id,
        if(accepted, coalesce(nullif(given_reason, ''), 'Cancelled by user'), NULL) AS cancellation_reason,
    if(accepted, request_ts, NULL) AS updated_at
FROM cancellations
