-- Reservations left-joined to real collection records.
SELECT r.resid, r.confid, r.status, c.colid, c.status AS collection_status
FROM reservations r LEFT JOIN collections c
  ON c.confid = r.confid AND r.confid <> '' AND c.confid <> '' AND c.status IS NOT NULL AND upper(c.status) <> 'NT0'
