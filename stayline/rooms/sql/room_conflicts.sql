SELECT DISTINCT request_seq, room_id,
    (SELECT count(*) FROM room_bookings stay
     WHERE stay.room_id = wish.room_id AND stay.status IN ('CONFIRMED', 'CHECKED_IN')
        AND wish.start_date < stay.end_date AND stay.start_date < wish.end_date) AS overlap_count
FROM room_requests wish
WHERE kind = 'BOOK'
