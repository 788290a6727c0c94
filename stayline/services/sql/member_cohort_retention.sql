WITH priced AS (
    SELECT *, (SELECT coalesce(sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01), 0)
               FROM service_items i WHERE i.booking_id = b.booking_id)::DECIMAL(36, 8) AS total
    FROM service_bookings b SEMI JOIN service_members USING (member_id)
), visits AS (
    SELECT *, date_trunc('month', min(start_time) OVER (PARTITION BY member_id)) AS cohort
    FROM priced
    WHERE status IN ('CONFIRMED', 'COMPLETED') AND start_time < TIMESTAMP '2025-09-10 12:00:00'
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, start_time)::INT AS months_since,
    cohort_size,
    count(DISTINCT member_id) AS active_members, sum(total)::DECIMAL(36, 8) AS revenue,
    active_members / cohort_size AS retention
FROM visits JOIN (SELECT cohort, count(DISTINCT member_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
