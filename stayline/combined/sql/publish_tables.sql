SELECT object_name, object_kind, row_count, id_sum::DECIMAL(38, 0) AS id_sum
FROM (
    SELECT 'room_members', 'table', count(*), sum(member_id) FROM room_members
    UNION ALL SELECT 'rooms', 'table', count(*), sum(room_id) FROM rooms
    UNION ALL SELECT 'room_bookings', 'table', count(*), sum(booking_id) FROM room_bookings
    UNION ALL SELECT 'room_payments', 'table', count(*), sum(payment_id) FROM room_payments
    UNION ALL SELECT 'room_audit', 'table', count(*), sum(audit_id) FROM room_audit
    UNION ALL SELECT 'service_members', 'table', count(*), sum(member_id) FROM service_members
    UNION ALL SELECT 'service_bookings', 'table', count(*), sum(booking_id) FROM service_bookings
    UNION ALL SELECT 'service_items', 'table', count(*), sum(booking_item_id) FROM service_items
    UNION ALL SELECT 'member_ltv', 'view', count(*), sum(member_id) FROM room_members
    UNION ALL SELECT 'room_type_outlook', 'view', count(DISTINCT room_type), NULL FROM rooms
    UNION ALL SELECT 'booking_overview', 'view', count(*), sum(booking_id)
        FROM service_bookings SEMI JOIN service_members USING (member_id)
    UNION ALL SELECT 'member_value', 'view', count(*), sum(member_id) FROM service_members
) objects(object_name, object_kind, row_count, id_sum)
