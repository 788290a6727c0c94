SELECT DISTINCT request_seq, member_id,
    (SELECT count(*) FROM service_bookings slot
     WHERE slot.member_id = wish.member_id AND slot.booking_id IS DISTINCT FROM wish.booking_id
        AND slot.status IN ('PENDING', 'CONFIRMED') AND coalesce(wish.status, '') IN ('', 'PENDING', 'CONFIRMED')
        AND wish.start_time < slot.end_time AND slot.start_time < wish.end_time) AS overlap_count
FROM service_requests wish
WHERE kind = 'BOOK'
