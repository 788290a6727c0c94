WITH priced AS (
    SELECT *, (SELECT coalesce(sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01), 0)
               FROM service_items i WHERE i.booking_id = b.booking_id)::DECIMAL(36, 8) AS total
    FROM service_bookings b SEMI JOIN service_members USING (member_id)
), segments AS (
    SELECT member_id, CASE WHEN sum(total) >= 5000 THEN 'Gold' WHEN sum(total) >= 1000 THEN 'Silver'
        WHEN sum(total) > 0 THEN 'Bronze' ELSE 'New' END AS value_segment
    FROM priced
    GROUP BY member_id
), spend AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, member_id, sum(total)::DECIMAL(36, 8) AS revenue
    FROM priced
    WHERE status IN ('CONFIRMED', 'COMPLETED') AND year(start_time) = 2025
    GROUP BY ALL
)
SELECT month_start, (row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, member_id))::INT AS member_rank,
    member_id, full_name, value_segment, revenue
FROM spend JOIN segments USING (member_id) JOIN service_members USING (member_id)
QUALIFY member_rank <= 5
