-- Guests, by e-mail, with two or more orders.
WITH g AS (
  SELECT DISTINCT lower(trim(email)) AS guest_email, orderidentity AS orderid FROM orderaddresses WHERE trim(email) <> ''
)
SELECT guest_email, count(DISTINCT g.orderid) AS orders, count(DISTINCT r.resid) AS reservations, min(g.orderid) AS first_order_id
FROM g LEFT JOIN reservations r ON r.orderid = g.orderid
GROUP BY guest_email HAVING count(DISTINCT g.orderid) > 1
