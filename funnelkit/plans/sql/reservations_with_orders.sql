-- Reservation and order pairs.
SELECT r.resid, r.orderid, r.status, o.created_at AS order_created_at, o.channel
FROM reservations r JOIN booking_orders o ON o.orderid = r.orderid
