-- Stayed bookings per family and nights.
SELECT coalesce(h.parent, '??') AS family,
       date_diff('day', x.arrivaldate::DATE, x.departuredate::DATE)::INT AS nights, count(*)::BIGINT AS bookings
FROM reservations x LEFT JOIN hotel_chains h ON h.code = substr(x.propertycode, 1, 2)
WHERE upper(x.status) IN ('CONFIRMED','SUCCEEDED','PHONED')
  AND date_diff('day', x.arrivaldate::DATE, x.departuredate::DATE) IS NOT NULL
GROUP BY ALL
