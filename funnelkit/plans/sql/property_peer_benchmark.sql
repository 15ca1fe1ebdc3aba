-- Each property's rooms and daily rate per month against the other properties of its chain family.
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
), months AS (
  SELECT propertycode, date_trunc('month', night)::DATE AS month, c.parent AS family,
         count(*) AS rooms, sum(usd) AS revenue_usd, count(usd) AS converted
  FROM each_night JOIN hotel_chains c ON c.code = substr(propertycode, 1, 2)
  WHERE c.parent IS NOT NULL GROUP BY ALL
), peers AS (
  SELECT a.propertycode, a.month, a.family, sum(b.revenue_usd) / nullif(sum(b.converted), 0) AS rate, coalesce(sum(b.rooms), 0) AS rooms
  FROM months a LEFT JOIN months b ON a.family = b.family AND a.month = b.month AND a.propertycode != b.propertycode
  GROUP BY ALL
)
SELECT propertycode, month, family, m.rooms, m.rooms / (m.rooms + p.rooms) AS room_share, revenue_usd,
       revenue_usd / converted AS adr_usd, p.rate AS peer_adr_usd, revenue_usd / converted / nullif(p.rate, 0) AS adr_index
FROM months m JOIN peers p USING (propertycode, month, family)
