-- Joined rows per family and collection bucket.
WITH r AS (
  SELECT * FROM reservations
  WHERE upper(status) IN ('CONFIRMED', 'NO SHOW', 'NOT HONORED', 'PHONED', 'CANCELED')
    AND prop_id IS NOT NULL AND prop_id <> '' AND compid IS NOT NULL AND compid <> 0
    AND departuredate BETWEEN TIMESTAMP '2021-09-01 00:00:00' AND TIMESTAMP '2021-10-19 23:59:59'
)
SELECT coalesce(h.parent, 'NA') AS family,
       CASE WHEN c.confid IS NOT NULL THEN upper(c.status) ELSE 'UNMATCHED:' || upper(r.status) END AS bucket,
       count(*)::BIGINT AS rows
FROM r LEFT JOIN collections c
  ON c.confid = r.confid AND r.confid <> '' AND c.confid <> '' AND c.status IS NOT NULL AND upper(c.status) <> 'NT0'
LEFT JOIN hotel_chains h ON h.code = substr(r.propertycode, 1, 2)
GROUP BY ALL
