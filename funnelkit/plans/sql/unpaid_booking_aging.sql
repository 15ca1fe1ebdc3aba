-- Departed bookings without a collection record by 31 March 2022, by family and age.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY resid ORDER BY updated_at DESC, status DESC NULLS LAST,
      orderid DESC NULLS LAST, confid DESC NULLS LAST, propertycode DESC NULLS LAST, prop_id DESC NULLS LAST,
      compid DESC NULLS LAST, promocode DESC NULLS LAST, arrivaldate DESC NULLS LAST, departuredate DESC NULLS LAST,
      rate_amount DESC NULLS LAST, currency DESC NULLS LAST, created_at DESC NULLS LAST) AS version
    FROM reservations)
  WHERE version = 1 AND upper(status) IN ('CONFIRMED', 'NOT HONORED', 'PHONED') AND departuredate::DATE <= DATE '2022-03-31'
    AND prop_id <> '' AND compid <> 0
), unpaid AS (
  SELECT *, DATE '2022-03-31' - departuredate::DATE AS age FROM cur
  WHERE NOT EXISTS (
    SELECT 1 FROM collections c
    WHERE c.confid = cur.confid AND c.confid <> '' AND upper(c.status) <> 'NT0'
      AND (c.collected_at IS NULL OR c.collected_at::DATE <= DATE '2022-03-31'))
), usd AS (
  SELECT unpaid.*, rate_amount * CASE WHEN upper(currency) = 'USD' THEN 1 ELSE (
    SELECT arg_max(f.usd_per_unit, (f.rate_date, f.rateid)) FROM fx_rates f
    WHERE upper(f.currency) = upper(unpaid.currency) AND f.rate_date <= unpaid.created_at::DATE) END AS usd
  FROM unpaid
)
SELECT coalesce(h.parent, 'NA') AS family,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_band,
       count(*) AS bookings, coalesce(sum(usd), 0) AS open_usd
FROM usd LEFT JOIN hotel_chains h ON h.code = substr(propertycode, 1, 2)
GROUP BY ALL
