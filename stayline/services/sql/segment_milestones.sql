WITH priced AS (
    SELECT *, (SELECT coalesce(sum(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01), 0)
               FROM service_items i WHERE i.booking_id = b.booking_id)::DECIMAL(36, 8) AS total
    FROM service_bookings b SEMI JOIN service_members USING (member_id)
), progress AS (
    SELECT *, row_number() OVER turn AS booking_no, (sum(total) OVER turn)::DECIMAL(36, 8) AS spend_so_far
    FROM priced
    WINDOW turn AS (PARTITION BY member_id ORDER BY start_time, booking_id)
)
SELECT member_id, value_segment, booking_id, start_time AS reached_at, booking_no, spend_so_far
FROM progress JOIN (VALUES ('Bronze', 0.00000001), ('Silver', 1000), ('Gold', 5000)) levels(value_segment, needed)
    ON spend_so_far >= needed
QUALIFY booking_no = min(booking_no) OVER (PARTITION BY member_id, value_segment)
