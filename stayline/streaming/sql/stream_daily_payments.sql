SELECT request_ts::DATE AS paid_day, coalesce(nullif(method, ''), 'CARD') AS method, count(*) AS num_payments,
    sum(round(r.amount, 2))::DECIMAL(20, 2) AS amount, max(request_ts) AS last_paid_at
FROM (SELECT DISTINCT * FROM room_requests WHERE kind = 'PAY') r JOIN room_bookings USING (booking_id)
WHERE status IS DISTINCT FROM 'CANCELLED' AND coalesce(r.method, '') IN ('', 'CARD', 'CASH', 'TRANSFER', 'VOUCHER')
    AND r.amount >= 0 AND round(r.amount, 2) < 100000000
GROUP BY ALL
