-- Daily sessions and users by whether the session was the visitor's first.
WITH e AS (
  SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS number
  FROM web_events
), s AS (
  SELECT user_pseudo_id, min(event_date) AS day, bool_or(event_name = 'first_visit') AS first_visit,
         arg_min(number, (event_timestamp, coalesce(event_bundle_sequence_id, -1), coalesce(batch_event_index, -1), number))
           FILTER (number IS NOT NULL) AS number
  FROM e WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY user_pseudo_id, sid
)
SELECT strptime(day, '%Y%m%d')::DATE AS session_date,
       CASE WHEN first_visit OR number = 1 THEN 'new' ELSE 'returning' END AS visitor_type,
       count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users
FROM s GROUP BY ALL
