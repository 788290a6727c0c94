SELECT table_name, booking_id, member_id, missing_step, (DATE '2025-09-10' - ended::DATE)::INT AS days_since_end
FROM (
    SELECT 'room_bookings' AS table_name, booking_id, member_id, status, end_date AS ended FROM room_bookings
    UNION ALL
    SELECT 'service_bookings', booking_id, member_id, status, end_time FROM service_bookings
) JOIN (VALUES
    ('room_bookings', 'CONFIRMED', 'check_in'),
    ('room_bookings', 'CHECKED_IN', 'check_out'),
    ('service_bookings', 'PENDING', 'confirm'),
    ('service_bookings', 'CONFIRMED', 'complete')
) steps(table_name, status, missing_step) USING (table_name, status)
WHERE ended <= TIMESTAMP '2025-09-10 12:00:00'
