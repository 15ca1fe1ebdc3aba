-- Billable reservations departing in the period.
SELECT resid, confid, status, propertycode, departuredate FROM reservations
WHERE upper(status) IN ('CONFIRMED', 'NO SHOW', 'NOT HONORED', 'PHONED', 'CANCELED')
  AND prop_id IS NOT NULL AND prop_id <> '' AND compid IS NOT NULL AND compid <> 0
  AND departuredate BETWEEN TIMESTAMP '2021-09-01 00:00:00' AND TIMESTAMP '2021-10-19 23:59:59'
