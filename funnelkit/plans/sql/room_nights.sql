-- Stayed nights per family.
WITH r AS (
  SELECT coalesce(h.parent, '??') AS family, upper(x.status) AS s,
         date_diff('day', x.arrivaldate::DATE, x.departuredate::DATE) AS nights
  FROM reservations x LEFT JOIN hotel_chains h ON h.code = substr(x.propertycode, 1, 2)
), c AS (
  SELECT family, coalesce(sum(nights) FILTER (WHERE s IN ('CONFIRMED','SUCCEEDED','PHONED')), 0)::BIGINT AS confnights,
         count(*) FILTER (WHERE s = 'CONFIRMED')::BIGINT AS confirmed
  FROM r GROUP BY family
)
SELECT family, confnights, confirmed,
       (CASE WHEN confirmed = 0 THEN NULL
             ELSE sign(confnights) * ((20 * abs(confnights) + confirmed) // (2 * confirmed)) END
        ::DECIMAL(38,0) / 10)::DECIMAL(20,1) AS nights_per
FROM c
