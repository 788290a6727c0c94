WITH steps AS (
    SELECT *, lag(audit_id) OVER trail IS NULL AS is_first, lead(audit_id) OVER trail IS NULL AS is_last,
        old_status IS DISTINCT FROM lag(new_status) OVER trail
            OR old_start_date IS DISTINCT FROM lag(new_start_date) OVER trail
            OR old_end_date IS DISTINCT FROM lag(new_end_date) OVER trail AS differs
    FROM room_audit
    WINDOW trail AS (PARTITION BY booking_id ORDER BY audit_id)
)
SELECT booking_id, 'no_trail' AS finding, NULL::BIGINT AS audit_id FROM room_bookings ANTI JOIN steps USING (booking_id)
UNION ALL
SELECT booking_id, 'no_insert', audit_id FROM steps WHERE is_first AND action <> 'INSERT'
UNION ALL
SELECT booking_id, 'broken_chain', min(audit_id) FROM steps WHERE differs AND NOT is_first GROUP BY booking_id
UNION ALL
SELECT booking_id, 'missing_booking', audit_id FROM steps ANTI JOIN room_bookings USING (booking_id)
WHERE is_last AND action <> 'DELETE'
UNION ALL
SELECT booking_id, 'deleted_but_stored', audit_id FROM steps JOIN room_bookings USING (booking_id)
WHERE is_last AND action = 'DELETE'
UNION ALL
SELECT booking_id, 'stale_trail', audit_id FROM steps JOIN room_bookings USING (booking_id)
WHERE is_last AND action <> 'DELETE' AND (new_status IS DISTINCT FROM status
    OR new_start_date IS DISTINCT FROM start_date OR new_end_date IS DISTINCT FROM end_date)
