-- Funnel status-set counts per family.
WITH r AS (
  SELECT coalesce(h.parent, '??') AS family, upper(x.status) AS s, x.status
  FROM reservations x LEFT JOIN hotel_chains h ON h.code = substr(x.propertycode, 1, 2)
)
SELECT family, count(*)::BIGINT AS started,
       count(*) FILTER (WHERE s = 'ABANDONED')::BIGINT AS abandoned,
       count(*) FILTER (WHERE status IS NOT NULL AND s <> 'ABANDONED')::BIGINT AS completed,
       count(*) FILTER (WHERE s IN ('CONFIRMED','NO SHOW','NOT HONORED','PHONED','CANCELED','TEST'))::BIGINT AS booked,
       count(*) FILTER (WHERE s IN ('CONFIRMED','NO SHOW','NOT HONORED','PHONED','CANCELED','TEST','SENT','PENDING','FAILED'))::BIGINT AS attempted,
       count(*) FILTER (WHERE s IN ('CONFIRMED','PHONED'))::BIGINT AS confirmed_or_phoned,
       count(*) FILTER (WHERE status IS NULL)::BIGINT AS unknown_status
FROM r GROUP BY family
