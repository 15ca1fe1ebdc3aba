-- Session attribution with a single range window over each user's session ids (earlier sessions only).
WITH e AS (
  SELECT user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         event_timestamp AS ts, event_bundle_sequence_id AS b, batch_event_index AS i,
         CASE WHEN coalesce(collected_traffic_source.manual_source, collected_traffic_source.manual_medium,
                            collected_traffic_source.manual_campaign_name, collected_traffic_source.manual_term,
                            collected_traffic_source.manual_content) IS NOT NULL
              THEN {'source': collected_traffic_source.manual_source, 'medium': collected_traffic_source.manual_medium,
                    'campaign': collected_traffic_source.manual_campaign_name,
                    'term': collected_traffic_source.manual_term,
                    'content': collected_traffic_source.manual_content} END AS touch
  FROM web_events WHERE event_name NOT IN ('session_start', 'first_visit')
), k AS (SELECT * FROM e WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL),
s AS (
  SELECT user_pseudo_id, ga_session_id,
         first(touch ORDER BY ts, b NULLS FIRST, i NULLS FIRST, touch NULLS FIRST) AS first_touch,
         first(touch ORDER BY ts DESC, b DESC NULLS LAST, i DESC NULLS LAST, touch DESC)
           FILTER (WHERE touch IS NOT NULL) AS last_touch
  FROM k GROUP BY ALL
), a AS (
  SELECT user_pseudo_id, ga_session_id,
         coalesce(first_touch, last(last_touch IGNORE NULLS) OVER (
           PARTITION BY user_pseudo_id ORDER BY ga_session_id
           RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING)) AS t
  FROM s
)
SELECT user_pseudo_id, ga_session_id, t.source AS source, t.medium AS medium, t.campaign AS campaign,
       t.term AS term, t.content AS content,
       coalesce(t.source, '(direct)') || ' / ' || coalesce(t.medium, '(none)') AS source_medium
FROM a
