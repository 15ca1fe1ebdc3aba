-- Multi-room bookings and their extra rooms per family.
SELECT coalesce(h.parent, '??') AS family,
       count(*) FILTER (WHERE upper(x.status) = 'MULTI-ROOM')::BIGINT AS multi_room,
       coalesce(sum(length(x.confid) - length(replace(x.confid, ',', '')))
                FILTER (WHERE upper(x.status) = 'MULTI-ROOM'), 0)::BIGINT AS mrcount
FROM reservations x LEFT JOIN hotel_chains h ON h.code = substr(x.propertycode, 1, 2)
GROUP BY ALL
