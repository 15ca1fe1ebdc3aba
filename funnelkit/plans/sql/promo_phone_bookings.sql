-- Confirmed bookings with a phone-agent promo prefix per family.
SELECT coalesce(h.parent, '??') AS family,
       count(*) FILTER (WHERE upper(x.status) = 'CONFIRMED'
                        AND regexp_matches(x.promocode, '^ ?(GC|MR|HH|PW|CM|MG|MW|CB|CE|TH|SL)', 'i'))::BIGINT AS phoned,
       count(*) FILTER (WHERE upper(x.status) = 'CONFIRMED')::BIGINT AS confirmed
FROM reservations x LEFT JOIN hotel_chains h ON h.code = substr(x.propertycode, 1, 2)
GROUP BY ALL
