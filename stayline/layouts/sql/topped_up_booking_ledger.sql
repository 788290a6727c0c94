WITH calls AS (
    SELECT DISTINCT request_seq, booking_id, amount, method FROM room_requests WHERE kind = 'PAY'
), payments AS (
    SELECT booking_id, amount FROM room_payments
    UNION ALL
    SELECT booking_id, round(amount, 2)
    FROM calls JOIN room_bookings USING (booking_id)
    WHERE amount >= 0 AND round(amount, 2) < 100000000 AND status IS DISTINCT FROM 'CANCELLED'
        AND coalesce(method, '') IN ('', 'CARD', 'CASH', 'TRANSFER', 'VOUCHER')
)
SELECT 'room_bookings' AS table_name, booking_id, member_id, status, count(amount) AS num_entries,
    coalesce(sum(amount), 0)::DECIMAL(36, 8) AS amount
FROM room_bookings LEFT JOIN payments USING (booking_id)
GROUP BY ALL
UNION ALL
SELECT 'service_bookings', booking_id, member_id, status, count(booking_item_id),
    coalesce(sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01), 0)::DECIMAL(36, 8)
FROM service_bookings LEFT JOIN service_items USING (booking_id)
GROUP BY ALL
