SELECT member_id, count(*) AS item_count,
    sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01)::DECIMAL(36, 8) AS lifetime_spend,
    CASE WHEN lifetime_spend >= 5000 THEN 'Gold' WHEN lifetime_spend >= 1000 THEN 'Silver'
        WHEN lifetime_spend > 0 THEN 'Bronze' ELSE 'New' END AS value_segment
FROM service_items JOIN service_bookings USING (booking_id) JOIN service_members USING (member_id)
GROUP BY member_id
