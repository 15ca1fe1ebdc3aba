-- Made bookings (current version per reservation: latest update, then greatest status, then the other
-- columns in table order, NULL lowest) per chain family and lead-time band.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY resid ORDER BY updated_at DESC, status DESC NULLS LAST,
                                           orderid DESC NULLS LAST, confid DESC NULLS LAST, propertycode DESC NULLS LAST, prop_id DESC NULLS LAST,
                                           compid DESC NULLS LAST, promocode DESC NULLS LAST, arrivaldate DESC NULLS LAST, departuredate DESC NULLS LAST,
                                           rate_amount DESC NULLS LAST, currency DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM reservations) WHERE rn = 1
), b AS (
  SELECT coalesce(h.parent, '??') AS family, upper(x.status) AS st,
         date_diff('day', x.created_at::DATE, x.arrivaldate::DATE) AS lead
  FROM cur x LEFT JOIN hotel_chains h ON h.code = substr(x.propertycode, 1, 2)
  WHERE upper(x.status) IN ('CONFIRMED', 'NO SHOW', 'NOT HONORED', 'PHONED', 'CANCELED', 'TEST')
)
SELECT family,
       CASE WHEN lead IS NULL THEN 'unknown' WHEN lead < 0 THEN 'negative' WHEN lead = 0 THEN 'same day'
            WHEN lead <= 7 THEN '1-7' WHEN lead <= 30 THEN '8-30' WHEN lead <= 90 THEN '31-90' ELSE '91+' END AS lead_band,
       count(*)::BIGINT AS bookings,
       count(*) FILTER (WHERE st = 'CANCELED')::BIGINT AS canceled,
       count(*) FILTER (WHERE st IN ('NO SHOW', 'NOT HONORED'))::BIGINT AS no_shows,
       (count(*) FILTER (WHERE st = 'CANCELED'))::DOUBLE / count(*) AS cancel_share,
       (count(*) FILTER (WHERE st IN ('NO SHOW', 'NOT HONORED')))::DOUBLE / count(*) AS no_show_share,
       avg(lead) AS avg_lead_days
FROM b GROUP BY 1, 2
