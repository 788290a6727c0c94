WITH states AS (
    SELECT *,
        if(action = 'DELETE', 'deleted',
            (new_status IS NULL, new_status, new_start_date, new_end_date)::VARCHAR) AS state
    FROM room_audit
    WHERE action IN ('INSERT', 'UPDATE', 'DELETE')
), changes AS (
    SELECT *, max(action_ts) OVER trail AS valid_from
    FROM states
    WINDOW trail AS (PARTITION BY booking_id ORDER BY audit_id)
    QUALIFY state IS DISTINCT FROM lag(state) OVER trail
), versions AS (
    SELECT *, lead(valid_from) OVER trail AS valid_to, lead(audit_id) OVER trail IS NULL AS is_current
    FROM changes
    WINDOW trail AS (PARTITION BY booking_id ORDER BY audit_id)
)
SELECT booking_id, (row_number() OVER (PARTITION BY booking_id ORDER BY audit_id))::INT AS version_no, audit_id,
    new_status AS status, new_start_date AS start_date, new_end_date AS end_date, valid_from, valid_to, is_current
FROM versions
WHERE action <> 'DELETE'
