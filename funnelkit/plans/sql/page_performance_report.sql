-- Views, entrances, exits and time to the next view of each page.
WITH v AS (
  SELECT DISTINCT user_pseudo_id AS u, ga_session_id AS s, event_timestamp AS t, event_bundle_sequence_id AS b,
         batch_event_index AS i, split_part(url, '?', 1) AS page
  FROM (SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
               list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url
        FROM web_events WHERE event_name = 'page_view')
  WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND url IS NOT NULL
), o AS (
  SELECT *, row_number() OVER w AS n, lead(t) OVER w AS next_t
  FROM v WINDOW w AS (PARTITION BY u, s ORDER BY t, b NULLS FIRST, i NULLS FIRST, page)
)
SELECT page, count(*) AS views, count(DISTINCT (u, s)) AS sessions, count(*) FILTER (n = 1) AS entrances,
       count(*) FILTER (next_t IS NULL) AS exits,
       round(count(*) FILTER (next_t IS NULL) / count(*), 4) AS exit_rate, avg(next_t - t) / 1e6 AS avg_seconds
FROM o GROUP BY page
