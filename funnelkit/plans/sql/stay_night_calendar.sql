-- Occupied rooms and room revenue in US dollars per property and night.
WITH cur AS (
  SELECT *, departuredate::DATE - arrivaldate::DATE AS nights FROM (
    SELECT *, row_number() OVER (PARTITION BY resid ORDER BY updated_at DESC, status DESC NULLS LAST,
      orderid DESC NULLS LAST, confid DESC NULLS LAST, propertycode DESC NULLS LAST, prop_id DESC NULLS LAST,
      compid DESC NULLS LAST, promocode DESC NULLS LAST, arrivaldate DESC NULLS LAST, departuredate DESC NULLS LAST,
      rate_amount DESC NULLS LAST, currency DESC NULLS LAST, created_at DESC NULLS LAST) AS version
    FROM reservations)
  WHERE version = 1 AND upper(status) IN ('CONFIRMED', 'SUCCEEDED', 'PHONED')
), stays AS (
  SELECT propertycode, arrivaldate::DATE AS arrival, nights, rate_amount / nights * CASE WHEN upper(currency) = 'USD' THEN 1 ELSE (
    SELECT arg_max(f.usd_per_unit, (f.rate_date, f.rateid)) FROM fx_rates f
    WHERE upper(f.currency) = upper(cur.currency) AND f.rate_date <= cur.created_at::DATE) END AS usd
  FROM cur WHERE nights > 0
), each_night AS (
  SELECT propertycode, arrival, usd, arrival + unnest(range(nights))::INTEGER AS night FROM stays
)
SELECT propertycode, night, count(*) AS rooms, count(*) FILTER (night = arrival) AS arrivals,
       sum(usd) AS revenue_usd, sum(usd) / count(usd) AS adr_usd
FROM each_night GROUP BY ALL
