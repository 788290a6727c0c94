WITH uses AS (
    SELECT DISTINCT booking_id, service_name AS name
    FROM service_items JOIN service_bookings USING (booking_id)
    WHERE status IN ('CONFIRMED', 'COMPLETED')
), common AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS baskets, (SELECT count(DISTINCT booking_id) FROM uses) AS n
    FROM uses
    QUALIFY baskets >= 5 AND baskets * 1000 >= (SELECT count(DISTINCT booking_id) FROM uses)
), sets AS (
    SELECT a.name AS service_a, b.name AS service_b, NULL AS service_c, a.n, a.baskets / a.n * b.baskets / a.n AS chance
    FROM common a JOIN common b ON a.booking_id = b.booking_id AND a.name < b.name
    UNION ALL
    SELECT a.name, b.name, c.name, a.n, a.baskets / a.n * b.baskets / a.n * c.baskets / a.n
    FROM common a JOIN common b ON a.booking_id = b.booking_id AND a.name < b.name
    JOIN common c ON b.booking_id = c.booking_id AND b.name < c.name
)
SELECT service_a, service_b, service_c, count(*) AS num_bookings, count(*) / n AS support, count(*) / n / chance AS lift
FROM sets
GROUP BY service_a, service_b, service_c, n, chance
HAVING count(*) >= 5 AND count(*) * 1000 >= n
