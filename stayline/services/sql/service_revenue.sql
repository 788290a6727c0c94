WITH sales AS (
    SELECT strftime(start_time, '%Y-%m') AS month, lower(trim(service_name, ' ')) AS service_key,
        count(DISTINCT booking_id) AS num_bookings,
        sum(quantity::DECIMAL(20, 2) * unit_price)::DECIMAL(36, 8) AS list_value,
        sum(quantity::DECIMAL(20, 2) * unit_price * discount_pct * 0.01)::DECIMAL(36, 8) AS discount_given,
        sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01)::DECIMAL(36, 8) AS revenue
    FROM service_items JOIN service_bookings USING (booking_id)
    WHERE status IN ('CONFIRMED', 'COMPLETED')
    GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month), 0)::DOUBLE AS revenue_share,
    (rank() OVER (PARTITION BY month ORDER BY revenue DESC))::INT AS revenue_rank
FROM sales
