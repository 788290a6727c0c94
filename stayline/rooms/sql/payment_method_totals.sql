SELECT ['month_method', 'month', 'method', 'all'][grouping(paid_month, method) + 1] AS total_level, paid_month, method,
    count(*) AS num_payments, count(DISTINCT booking_id) AS num_bookings,
    coalesce(sum(p.amount), 0)::DECIMAL(20, 2) AS amount,
    coalesce(sum(p.amount) FILTER (status = 'CANCELLED'), 0)::DECIMAL(20, 2) AS cancelled_amount
FROM (SELECT *, strftime(paid_date, '%Y-%m') AS paid_month FROM room_payments) p
LEFT JOIN room_bookings USING (booking_id)
GROUP BY CUBE (paid_month, method)
