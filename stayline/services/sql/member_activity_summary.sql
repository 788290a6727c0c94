WITH priced AS (
    SELECT *, (SELECT coalesce(sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01), 0)
               FROM service_items i WHERE i.booking_id = b.booking_id)::DECIMAL(36, 8) AS total
    FROM service_bookings b SEMI JOIN service_members USING (member_id)
), earning AS (
    SELECT member_id, total FROM priced
    WHERE status IN ('CONFIRMED', 'COMPLETED')
        AND start_time >= TIMESTAMP '2025-08-11' AND start_time < TIMESTAMP '2025-09-11'
)
SELECT *, row_number() OVER (ORDER BY spend_in_range DESC, unicode(full_name), member_id) AS report_position
FROM (
    SELECT member_id, full_name, status, count(total) AS bookings_in_range,
        coalesce(sum(total), 0)::DECIMAL(36, 8) AS spend_in_range
    FROM service_members LEFT JOIN earning USING (member_id)
    GROUP BY ALL
)
