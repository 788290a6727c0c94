SELECT member_id, full_name AS member_name, count(DISTINCT booking_id) AS total_bookings,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_paid
FROM room_members LEFT JOIN room_bookings USING (member_id) LEFT JOIN room_payments USING (booking_id)
GROUP BY ALL
