-- Orders without a reservation, and reservations without an order, within a day of the first of either.
WITH ordered AS (SELECT orderid, min(created_at) AS t FROM booking_orders WHERE created_at IS NOT NULL GROUP BY orderid),
reserved AS (SELECT orderid, min(created_at) AS t FROM reservations WHERE created_at IS NOT NULL GROUP BY orderid),
newest AS (SELECT greatest((SELECT max(created_at) FROM booking_orders), (SELECT max(created_at) FROM reservations)) AS t),
waiting AS (
  SELECT o.orderid, 'reservation' AS missing, o.t AS first_seen, r.t AS partner FROM ordered o LEFT JOIN reserved r USING (orderid)
  UNION ALL
  SELECT r.orderid, 'order', r.t, o.t FROM reserved r LEFT JOIN ordered o USING (orderid)
)
SELECT orderid, missing, first_seen
FROM waiting, newest
WHERE orderid IS NOT NULL AND first_seen + INTERVAL 24 HOUR <= newest.t
  AND (partner IS NULL OR partner > first_seen + INTERVAL 24 HOUR)
