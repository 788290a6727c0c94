WITH open_slots AS (
    FROM service_bookings WHERE status IN ('PENDING', 'CONFIRMED')
)
SELECT 'room_bookings' AS table_name, booking_id AS row_key, 'member_not_found' AS reason
FROM room_bookings ANTI JOIN room_members USING (member_id)
UNION ALL
SELECT 'room_bookings', booking_id, 'room_not_found' FROM room_bookings ANTI JOIN rooms USING (room_id)
UNION ALL
SELECT 'room_bookings', booking_id, 'bad_interval' FROM room_bookings WHERE end_date <= start_date
UNION ALL
SELECT 'room_bookings', booking_id, 'over_capacity' FROM room_bookings JOIN rooms USING (room_id)
WHERE num_guests > capacity
UNION ALL
SELECT 'room_payments', payment_id, 'booking_not_found' FROM room_payments ANTI JOIN room_bookings USING (booking_id)
UNION ALL
SELECT 'service_items', booking_item_id, 'booking_not_found'
FROM service_items ANTI JOIN service_bookings USING (booking_id)
UNION ALL
SELECT 'service_bookings', booking_id, 'member_not_found'
FROM service_bookings ANTI JOIN service_members USING (member_id)
UNION ALL
SELECT 'service_bookings', booking_id, 'bad_interval' FROM service_bookings WHERE start_time >= end_time
UNION ALL
SELECT 'service_bookings', booking_id, 'member_not_active' FROM open_slots JOIN service_members m USING (member_id)
WHERE start_time > TIMESTAMP '2025-09-10 12:00:00' AND m.status <> 'ACTIVE'
UNION ALL
SELECT DISTINCT 'service_bookings', a.booking_id, 'member_overlap' FROM open_slots a JOIN open_slots b USING (member_id)
WHERE a.booking_id <> b.booking_id AND a.start_time < b.end_time AND b.start_time < a.end_time
