-- Device ids holding at least 5% of a day's events.
WITH t AS (SELECT event_date, count(*) AS total FROM web_events GROUP BY ALL),
u AS (
  SELECT event_date, user_pseudo_id, count(*) AS events,
         count(DISTINCT list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value) AS sessions
  FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
)
SELECT u.event_date, u.user_pseudo_id, u.events::BIGINT AS events,
       (((u.events * 20000 + t.total) // (2 * t.total))::DECIMAL(38,0) / 10000)::DECIMAL(10,4) AS share,
       u.sessions::BIGINT AS sessions
FROM u JOIN t USING (event_date) WHERE u.events >= 0.05 * t.total
