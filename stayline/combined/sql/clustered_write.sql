SELECT table_name, lookup_id, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT 'room_bookings' AS table_name, room_id AS lookup_id, booking_id AS id FROM room_bookings
    UNION ALL SELECT 'room_payments', booking_id, payment_id FROM room_payments
    UNION ALL SELECT 'service_bookings', member_id, booking_id FROM service_bookings
    UNION ALL SELECT 'service_items', booking_id, booking_item_id FROM service_items
)
GROUP BY ALL
