-- How often each parameter key appears per event name, in which slot, and how often it repeats in one event.
WITH e AS (SELECT event_name, row_number() OVER () AS id, event_params FROM web_events),
p AS (SELECT event_name, id, unnest(event_params) AS p FROM e),
per_event AS (
  SELECT event_name, id, p.key AS key, count(*) AS n, count(p.value.string_value) AS s, count(p.value.int_value) AS i,
         count(p.value.double_value) AS d
  FROM p GROUP BY ALL
)
SELECT event_name, key, sum(n)::BIGINT AS entries, count(*) AS events_with_key, count(*) FILTER (n > 1) AS events_with_repeat,
       sum(s)::BIGINT AS string_slot, sum(i)::BIGINT AS int_slot, sum(d)::BIGINT AS double_slot
FROM per_event GROUP BY ALL
