SELECT member_id, booking_id, booking_item_id, service_name, quantity, unit_price, discount_pct,
    (quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01)::DECIMAL(26, 8) AS line_total
FROM service_items JOIN service_bookings USING (booking_id) JOIN service_members USING (member_id)
WHERE start_time >= TIMESTAMP '2025-08-11' AND start_time < TIMESTAMP '2025-09-11'
