WITH priced AS (
    SELECT *, (SELECT coalesce(sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01), 0)
               FROM service_items i WHERE i.booking_id = b.booking_id)::DECIMAL(36, 8) AS total
    FROM service_bookings b SEMI JOIN service_members USING (member_id)
)
SELECT make_date(2025, month_no, 1) AS month_start, count(total) AS num_bookings,
    coalesce(sum(total), 0)::DECIMAL(36, 8) AS revenue, coalesce(avg(total::DOUBLE), 0) AS avg_value
FROM range(1, 13) months(month_no)
LEFT JOIN (FROM priced WHERE status IN ('CONFIRMED', 'COMPLETED') AND year(start_time) = 2025)
    ON month(start_time) = month_no
GROUP BY month_no
