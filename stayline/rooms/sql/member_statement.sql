SELECT member_id, booking_id, room_id, start_date, end_date, status, payment_id, amount, paid_date, method
FROM room_bookings LEFT JOIN room_payments USING (booking_id)
WHERE member_id IN (SELECT member_id FROM room_members)
