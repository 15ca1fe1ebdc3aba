-- Chain family of each reservation.
SELECT r.resid, r.propertycode, substr(r.propertycode, 1, 2) AS prefix, coalesce(h.parent, '??') AS family,
       h.chain_name
FROM reservations r LEFT JOIN hotel_chains h ON h.code = substr(r.propertycode, 1, 2)
