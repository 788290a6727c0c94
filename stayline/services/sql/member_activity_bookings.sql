WITH priced AS (
    SELECT *, (SELECT coalesce(sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01), 0)
               FROM service_items i WHERE i.booking_id = b.booking_id)::DECIMAL(36, 8) AS total
    FROM service_bookings b SEMI JOIN service_members USING (member_id)
)
SELECT member_id, booking_id, start_time, end_time, status, total AS booking_total
FROM priced
WHERE start_time >= TIMESTAMP '2025-08-11' AND start_time < TIMESTAMP '2025-09-11'
