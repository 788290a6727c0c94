WITH known AS (
    FROM room_audit
    WHERE action IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY count(*) FILTER (action_ts > TIMESTAMP '2025-07-01') OVER (PARTITION BY booking_id ORDER BY audit_id) = 0
)
SELECT booking_id, new_status AS status, new_start_date AS start_date, new_end_date AS end_date
FROM known
QUALIFY audit_id = max(audit_id) OVER (PARTITION BY booking_id) AND action <> 'DELETE'
