-- Sessions per source and medium; attribution joined back to events as the original report does.
WITH e AS (
  SELECT user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         event_timestamp AS ts, event_bundle_sequence_id AS b, batch_event_index AS i,
         CASE WHEN coalesce(collected_traffic_source.manual_source, collected_traffic_source.manual_medium) IS NOT NULL
              THEN {'source': collected_traffic_source.manual_source,
                    'medium': collected_traffic_source.manual_medium} END AS touch
  FROM web_events
  WHERE event_date BETWEEN '20240101' AND '20240331' AND event_name NOT IN ('session_start', 'first_visit')
), s AS (
  SELECT user_pseudo_id, ga_session_id,
         first(touch ORDER BY ts, b NULLS FIRST, i NULLS FIRST, touch NULLS FIRST) AS first_touch,
         first(touch ORDER BY ts DESC, b DESC NULLS LAST, i DESC NULLS LAST, touch DESC)
           FILTER (WHERE touch IS NOT NULL) AS last_touch
  FROM e WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL GROUP BY ALL
), a AS (
  SELECT user_pseudo_id, ga_session_id,
         coalesce(first_touch, last(last_touch IGNORE NULLS) OVER (
           PARTITION BY user_pseudo_id ORDER BY ga_session_id
           RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)) AS t
  FROM s
), ev AS (
  SELECT e.user_pseudo_id, e.ga_session_id, a.t FROM e
  LEFT JOIN a ON a.user_pseudo_id = e.user_pseudo_id AND a.ga_session_id = e.ga_session_id
)
SELECT coalesce(t.source, '(direct)') AS source, coalesce(t.medium, '(none)') AS medium,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
                           THEN user_pseudo_id || '-' || ga_session_id END)::BIGINT AS sessions
FROM ev GROUP BY ALL
