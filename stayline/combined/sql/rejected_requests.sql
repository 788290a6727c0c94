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
), refused AS (
    SELECT 'CANCEL' AS kind, request_seq, booking_id, reason FROM cancellations
    UNION
    SELECT kind, request_seq, r.booking_id, CASE WHEN amount < 0 THEN 'negative_amount'
        WHEN b.booking_id IS NULL THEN 'booking_not_found' WHEN status = 'CANCELLED' THEN 'booking_cancelled' END
    FROM room_requests r LEFT JOIN room_bookings b ON b.booking_id = r.booking_id
    WHERE kind = 'PAY'
)
SELECT kind, request_seq, booking_id, error_code, reason, message
FROM refused JOIN (VALUES
    ('PAY', 'negative_amount', -20006, 'Amount cannot be negative.'),
    ('PAY', 'booking_cancelled', -20007, 'Cannot add payment to a CANCELLED booking.'),
    ('PAY', 'booking_not_found', -20008, 'Booking does not exist.'),
    ('CANCEL', 'already_cancelled', -20003, 'Booking is already cancelled.'),
    ('CANCEL', 'already_completed', -20003, 'Completed bookings cannot be cancelled.'),
    ('CANCEL', 'already_started', -20003, 'Past/ongoing bookings cannot be cancelled.'),
    ('CANCEL', 'booking_not_found', -20004, 'Booking not found.')
) catalogue(kind, reason, error_code, message) USING (kind, reason)
