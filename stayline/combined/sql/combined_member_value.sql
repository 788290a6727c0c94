WITH stays AS (
    SELECT lower(trim(email, ' ')) AS email_key, count(DISTINCT member_id) AS accounts,
        count(DISTINCT booking_id) AS bookings,
        sum(amount) FILTER (b.status <> 'CANCELLED') AS money
    FROM room_members LEFT JOIN room_bookings b USING (member_id) LEFT JOIN room_payments USING (booking_id)
    GROUP BY ALL
), visits AS (
    SELECT lower(trim(email, ' ')) AS email_key, count(DISTINCT member_id) AS accounts,
        count(DISTINCT booking_id) AS bookings,
        sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01) AS money
    FROM service_members LEFT JOIN service_bookings USING (member_id) LEFT JOIN service_items USING (booking_id)
    GROUP BY ALL
)
SELECT email_key, coalesce(stays.accounts, 0) AS room_accounts, coalesce(visits.accounts, 0) AS service_accounts,
    coalesce(stays.bookings, 0) + coalesce(visits.bookings, 0) AS total_bookings,
    coalesce(stays.money, 0)::DECIMAL(20, 2) AS room_revenue,
        coalesce(visits.money, 0)::DECIMAL(36, 8) AS service_spend,
    (room_revenue + service_spend)::DECIMAL(36, 8) AS total_value
FROM stays FULL JOIN visits USING (email_key)
