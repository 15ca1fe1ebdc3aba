-- Booked and collected US dollars per chain family and departure month.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY resid ORDER BY updated_at DESC, status DESC NULLS LAST,
      orderid DESC NULLS LAST, confid DESC NULLS LAST, propertycode DESC NULLS LAST, prop_id DESC NULLS LAST,
      compid DESC NULLS LAST, promocode DESC NULLS LAST, arrivaldate DESC NULLS LAST, departuredate DESC NULLS LAST,
      rate_amount DESC NULLS LAST, currency DESC NULLS LAST, created_at DESC NULLS LAST) AS version
    FROM reservations)
  WHERE version = 1 AND upper(status) IN ('CONFIRMED', 'NO SHOW', 'NOT HONORED', 'PHONED', 'CANCELED')
), b AS (
  SELECT cur.*, coalesce(h.parent, 'NA') AS family, date_trunc('month', departuredate)::DATE AS departure_month
  FROM cur LEFT JOIN hotel_chains h ON h.code = substr(propertycode, 1, 2)
), money AS (
  SELECT family, departure_month, 1 AS booking, rate_amount AS amount, upper(currency) AS code, created_at::DATE AS day FROM b
  UNION ALL
  SELECT b.family, b.departure_month, 0, c.amount, upper(b.currency), c.collected_at::DATE
  FROM collections c JOIN b ON b.confid = c.confid AND c.confid <> ''
  WHERE upper(c.status) IN ('P', 'PM', 'PL', 'PR')
    AND b.resid = (SELECT min(x.resid) FROM b x WHERE x.confid = c.confid)
), usd AS (
  SELECT m.*, amount * CASE WHEN code = 'USD' THEN 1 ELSE (
    SELECT arg_max(f.usd_per_unit, (f.rate_date, f.rateid)) FROM fx_rates f
    WHERE upper(f.currency) = m.code AND f.rate_date <= m.day) END AS usd
  FROM money m
)
SELECT family, departure_month, sum(booking)::BIGINT AS bookings,
       coalesce(sum(usd) FILTER (booking = 1), 0) AS booked_usd,
       coalesce(sum(usd) FILTER (booking = 0), 0) AS collected_usd,
       count(*) FILTER (usd IS NULL) AS unconverted
FROM usd GROUP BY ALL
