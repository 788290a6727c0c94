SELECT 'room_bookings' AS table_name, booking_id, member_id, status, count(payment_id) AS num_entries,
    coalesce(sum(amount), 0)::DECIMAL(36, 8) AS amount
FROM room_bookings LEFT JOIN room_payments USING (booking_id)
GROUP BY ALL
UNION ALL
SELECT 'service_bookings', booking_id, member_id, status, count(booking_item_id),
    coalesce(sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01), 0)::DECIMAL(36, 8)
FROM service_bookings LEFT JOIN service_items USING (booking_id)
GROUP BY ALL
