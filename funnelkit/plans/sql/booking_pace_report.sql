-- Bookings on the books some days before arrival, by the version in force at midnight of that day.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY resid ORDER BY updated_at, status NULLS FIRST,
    orderid NULLS FIRST, confid NULLS FIRST, propertycode NULLS FIRST, prop_id NULLS FIRST,
    compid NULLS FIRST, promocode NULLS FIRST, arrivaldate NULLS FIRST, departuredate NULLS FIRST,
    rate_amount NULLS FIRST, currency NULLS FIRST, created_at NULLS FIRST) AS version
  FROM reservations
), cur AS (
  SELECT r.resid, arrivaldate::DATE AS arrival, coalesce(h.parent, '??') AS family
  FROM ranked r LEFT JOIN hotel_chains h ON h.code = substr(propertycode, 1, 2)
  WHERE arrivaldate IS NOT NULL AND version = (SELECT max(x.version) FROM ranked x WHERE x.resid = r.resid)
), looks AS (
  SELECT *, unnest([90, 60, 30, 14, 7, 0])::INTEGER AS days_before FROM cur
), seen AS (
  SELECT l.resid, l.family, l.arrival, l.days_before, arg_max(coalesce(r.status, ''), r.version) AS status
  FROM looks l LEFT JOIN ranked r ON r.resid = l.resid AND r.updated_at < (l.arrival - l.days_before)::TIMESTAMP
  GROUP BY ALL
)
SELECT family, date_trunc('month', arrival)::DATE AS arrival_month, days_before,
       count(*) FILTER (upper(status) IN ('CONFIRMED', 'SUCCEEDED', 'PHONED')) AS bookings
FROM seen GROUP BY ALL
