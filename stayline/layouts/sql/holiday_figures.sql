WITH years AS (
    SELECT year(start_date) AS year FROM room_bookings UNION SELECT year(paid_date) FROM room_payments
    UNION SELECT year(action_ts) FROM room_audit UNION SELECT year(start_time) FROM service_bookings
), holidays AS (
    SELECT make_date(year, month, day_of_month) AS day, occasion
    FROM years, (
        VALUES ('New Year''s Day', 1, 1), ('Valentine''s Day', 2, 14), ('May Day', 5, 1),
            ('Christmas Eve', 12, 24), ('Christmas Day', 12, 25), ('New Year''s Eve', 12, 31)
    ) occasions(occasion, month, day_of_month)
    WHERE year IS NOT NULL
), earning AS (
    FROM service_bookings WHERE status IN ('CONFIRMED', 'COMPLETED')
)
SELECT day, occasion,
    (SELECT count(*) FROM room_bookings WHERE start_date::DATE = day AND status <> 'CANCELLED') AS arrivals,
    (SELECT coalesce(sum(amount), 0) FROM room_payments WHERE paid_date::DATE = day)::DECIMAL(20, 2) AS takings,
    (SELECT count(*) FROM earning WHERE start_time::DATE = day) AS appointments,
    (
        SELECT coalesce(sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01), 0)
        FROM earning JOIN service_items USING (booking_id) WHERE start_time::DATE = day
    )::DECIMAL(36, 8) AS service_revenue
FROM holidays
