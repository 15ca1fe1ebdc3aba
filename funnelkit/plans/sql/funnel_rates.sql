-- Whole-number funnel percentages per family, integer rounding.
WITH r AS (
  SELECT coalesce(h.parent, '??') AS family, upper(x.status) AS s, x.status
  FROM reservations x LEFT JOIN hotel_chains h ON h.code = substr(x.propertycode, 1, 2)
), c AS (
  SELECT family, count(*) AS started, count(*) FILTER (WHERE s = 'ABANDONED') AS abandoned,
         count(*) FILTER (WHERE status IS NOT NULL AND s <> 'ABANDONED') AS completed,
         count(*) FILTER (WHERE s IN ('CONFIRMED','NO SHOW','NOT HONORED','PHONED','CANCELED','TEST')) AS booked,
         count(*) FILTER (WHERE s IN ('CONFIRMED','NO SHOW','NOT HONORED','PHONED','CANCELED','TEST','SENT','PENDING','FAILED')) AS attempted,
         count(*) FILTER (WHERE s IN ('CONFIRMED','PHONED')) AS cp
  FROM r GROUP BY family
)
SELECT family,
       ((200 * abandoned + started) // nullif(2 * started, 0))::BIGINT AS abandoned_rt,
       ((200 * completed + started) // nullif(2 * started, 0))::BIGINT AS completed_rt,
       ((200 * booked + attempted) // nullif(2 * attempted, 0))::BIGINT AS res_rt,
       ((200 * cp + booked) // nullif(2 * booked, 0))::BIGINT AS conf_rt
FROM c
