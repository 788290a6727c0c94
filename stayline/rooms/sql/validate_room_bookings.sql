SELECT request_seq, reason IS NULL AS accepted,
    CASE reason WHEN 'bad_interval' THEN -20010 WHEN 'room_not_found' THEN -1403 WHEN 'over_capacity' THEN -20011 END
        AS error_code,
    reason, booking_id
FROM (
    SELECT DISTINCT request_seq, booking_id,
        CASE WHEN end_date <= start_date THEN 'bad_interval' WHEN capacity IS NULL THEN 'room_not_found'
            WHEN num_guests > capacity THEN 'over_capacity' END AS reason
    FROM room_changes LEFT JOIN rooms USING (room_id)
    WHERE op IN ('INSERT', 'UPDATE')
)
