-- Collection progress per property.
WITH r AS (
  SELECT * FROM reservations
  WHERE upper(status) IN ('CONFIRMED', 'NO SHOW', 'NOT HONORED', 'PHONED', 'CANCELED')
    AND prop_id IS NOT NULL AND prop_id <> '' AND compid IS NOT NULL AND compid <> 0
    AND departuredate BETWEEN TIMESTAMP '2021-09-01 00:00:00' AND TIMESTAMP '2021-10-19 23:59:59'
), j AS (
  SELECT r.propertycode, upper(c.status) AS code, c.confid IS NOT NULL AS matched
  FROM r LEFT JOIN collections c
    ON c.confid = r.confid AND r.confid <> '' AND c.confid <> '' AND c.status IS NOT NULL AND upper(c.status) <> 'NT0'
), g AS (
  SELECT propertycode, count(*) AS orig_res, count(*) FILTER (WHERE matched AND code IN ('P','PM','PL','PR')) AS paid,
         count(*) FILTER (WHERE matched) AS matched, count(*) FILTER (WHERE NOT matched) AS unmatched
  FROM j GROUP BY propertycode
)
SELECT propertycode, orig_res::BIGINT AS orig_res, paid::BIGINT AS paid, matched::BIGINT AS matched,
       unmatched::BIGINT AS unmatched, ((200 * paid + orig_res) // (2 * orig_res))::BIGINT AS pct_paid
FROM g
