-- Reservations of one guest name.
SELECT r.resid, r.orderid, a.addrid, a.firstname, a.lastname
FROM reservations r LEFT JOIN orderaddresses a ON a.orderidentity = r.orderid
WHERE upper(a.firstname) = 'ILSE' AND upper(a.lastname) = 'VARNHOLT'
