WITH spaced AS (
    SELECT *, row_number() OVER alike AS place,
        date_diff('second', lag(paid_date) OVER alike, paid_date) AS seconds_after
    FROM room_payments
    WHERE amount > 0 AND paid_date IS NOT NULL
    WINDOW alike AS (PARTITION BY booking_id, amount, method ORDER BY paid_date, payment_id)
)
SELECT payment_id, booking_id, amount,
    (SELECT arg_max(o.payment_id, o.place) FROM spaced o
     WHERE o.booking_id = r.booking_id AND o.amount = r.amount AND o.method IS NOT DISTINCT FROM r.method
        AND o.place < r.place AND coalesce(o.seconds_after > 600, true)) AS original_payment_id,
    seconds_after
FROM spaced r
WHERE seconds_after <= 600
