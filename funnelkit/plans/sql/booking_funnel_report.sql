-- Booking funnel per family over reservations x orders x addresses, joined row by row.
WITH j AS (
  SELECT coalesce(h.parent, '??') AS parent, upper(r.status) AS s, r.status, r.confid, r.promocode,
         date_diff('day', r.arrivaldate::DATE, r.departuredate::DATE) AS nights
  FROM reservations r JOIN booking_orders o ON o.orderid = r.orderid
  LEFT JOIN orderaddresses a ON a.orderidentity = r.orderid
  LEFT JOIN hotel_chains h ON h.code = substr(r.propertycode, 1, 2)
), g AS (
  SELECT parent, count(*) AS started, count(*) FILTER (WHERE s = 'ABANDONED') AS abandoned,
         count(*) FILTER (WHERE status IS NOT NULL AND s <> 'ABANDONED') AS compl,
         count(*) FILTER (WHERE s IN ('CONFIRMED','NO SHOW','NOT HONORED','PHONED','CANCELED','TEST','SENT','PENDING','FAILED')) AS attempted,
         count(*) FILTER (WHERE s = 'SENT') AS sent, count(*) FILTER (WHERE s = 'PENDING') AS pending,
         count(*) FILTER (WHERE s = 'MULTI-ROOM') AS multi_room,
         coalesce(sum(length(confid) - length(replace(confid, ',', ''))) FILTER (WHERE s = 'MULTI-ROOM'), 0) AS mrcount,
         count(*) FILTER (WHERE s = 'FAILED') AS failed, count(*) FILTER (WHERE s = 'RESCUED') AS rescued,
         count(*) FILTER (WHERE s = 'CONFIRMED') AS confirmed,
         count(*) FILTER (WHERE s = 'CONFIRMED' AND regexp_matches(promocode, '^ ?(GC|MR|HH|PW|CM|MG|MW|CB|CE|TH|SL)', 'i')) AS phoned,
         count(*) FILTER (WHERE s IN ('CONFIRMED','PHONED')) AS cp,
         count(*) FILTER (WHERE s = 'TEST') AS test, count(*) FILTER (WHERE s = 'CANCELED') AS canceled,
         count(*) FILTER (WHERE s IN ('CONFIRMED','NO SHOW','NOT HONORED','PHONED','CANCELED','TEST')) AS orig_res,
         count(*) FILTER (WHERE s = 'NO SHOW') AS no_show, count(*) FILTER (WHERE s = 'NOT HONORED') AS not_honored,
         coalesce(sum(nights) FILTER (WHERE s IN ('CONFIRMED','SUCCEEDED','PHONED')), 0) AS confnights
  FROM j GROUP BY parent
)
SELECT parent, started::BIGINT AS started, abandoned::BIGINT AS abandoned, compl::BIGINT AS compl,
       ((200 * abandoned + started) // nullif(2 * started, 0))::BIGINT AS abandoned_rt,
       ((200 * compl + started) // nullif(2 * started, 0))::BIGINT AS completed_rt,
       ((200 * orig_res + attempted) // nullif(2 * attempted, 0))::BIGINT AS res_rt,
       sent::BIGINT AS sent, pending::BIGINT AS pending, multi_room::BIGINT AS multi_room, mrcount::BIGINT AS mrcount,
       failed::BIGINT AS failed, rescued::BIGINT AS rescued, confirmed::BIGINT AS confirmed, phoned::BIGINT AS phoned,
       ((200 * cp + orig_res) // nullif(2 * orig_res, 0))::BIGINT AS conf_rt,
       test::BIGINT AS test, canceled::BIGINT AS canceled, orig_res::BIGINT AS orig_res, no_show::BIGINT AS no_show,
       not_honored::BIGINT AS not_honored, confnights::BIGINT AS confnights,
       (CASE WHEN confirmed = 0 THEN NULL
             ELSE sign(confnights) * ((20 * abs(confnights) + confirmed) // (2 * confirmed)) END
        ::DECIMAL(38,0) / 10)::DECIMAL(20,1) AS nights_per
FROM g
