-- First and last event time per session and the length in microseconds and minutes.
WITH e AS (
  SELECT user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         event_timestamp
  FROM web_events WHERE event_name NOT IN ('session_start', 'first_visit')
), s AS (
  SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts
  FROM e WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL GROUP BY ALL
)
SELECT user_pseudo_id, ga_session_id, first_ts, last_ts, last_ts - first_ts AS duration_us,
       ((((last_ts - first_ts) * 200 + 60000000) // 120000000)::DECIMAL(38,0) / 100)::DECIMAL(20,2) AS duration_minutes
FROM s
