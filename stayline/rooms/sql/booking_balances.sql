WITH accounts AS (
    SELECT booking_id, member_id, end_date,
        if(b.status = 'CANCELLED' OR end_date <= start_date, 0, sign(base_rate) * 0.01
            * ((abs(base_rate * 100)::BIGINT * date_diff('second', start_date, end_date) + 43200) // 86400)
        )::DECIMAL(20, 2) AS charge,
        (SELECT coalesce(sum(amount), 0) FROM room_payments p WHERE p.booking_id = b.booking_id)::DECIMAL(20, 2) AS paid
    FROM room_bookings b JOIN rooms USING (room_id)
)
SELECT booking_id, member_id, charge, paid, (charge - paid)::DECIMAL(20, 2) AS balance,
    if(charge > paid, greatest(DATE '2025-09-10' - end_date::DATE, 0), 0)::INT AS days_overdue
FROM accounts
WHERE charge <> paid
