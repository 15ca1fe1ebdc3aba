-- Per session: date, first-event touch and latest non-empty touch, by row numbering.
WITH e AS (
  SELECT user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         event_date, event_timestamp AS ts, event_bundle_sequence_id AS b, batch_event_index AS i,
         collected_traffic_source.manual_source AS s, collected_traffic_source.manual_medium AS m,
         collected_traffic_source.manual_campaign_name AS c, collected_traffic_source.manual_term AS t,
         collected_traffic_source.manual_content AS ct
  FROM web_events WHERE event_name NOT IN ('session_start', 'first_visit')
), k AS (
  SELECT *, coalesce(s, m, c, t, ct) IS NOT NULL AS has_touch FROM e
  WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
), f AS (
  SELECT user_pseudo_id, ga_session_id, s, m, c, t, ct, has_touch,
         row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id
                            ORDER BY ts, b NULLS FIRST, i NULLS FIRST, has_touch,
                                     s NULLS FIRST, m NULLS FIRST, c NULLS FIRST, t NULLS FIRST, ct NULLS FIRST) AS rn
  FROM k
), l AS (
  SELECT user_pseudo_id, ga_session_id, s, m, c, t, ct,
         row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id
                            ORDER BY ts DESC, b DESC NULLS LAST, i DESC NULLS LAST,
                                     s DESC NULLS LAST, m DESC NULLS LAST, c DESC NULLS LAST, t DESC NULLS LAST,
                                     ct DESC NULLS LAST) AS rn
  FROM k WHERE has_touch
), d AS (
  SELECT user_pseudo_id, ga_session_id, try_strptime(min(event_date), '%Y%m%d')::DATE AS session_date
  FROM k GROUP BY ALL
)
SELECT d.user_pseudo_id, d.ga_session_id, d.session_date,
       CASE WHEN f.has_touch THEN f.s END AS first_source, CASE WHEN f.has_touch THEN f.m END AS first_medium,
       CASE WHEN f.has_touch THEN f.c END AS first_campaign, CASE WHEN f.has_touch THEN f.t END AS first_term,
       CASE WHEN f.has_touch THEN f.ct END AS first_content,
       l.s AS last_source, l.m AS last_medium, l.c AS last_campaign, l.t AS last_term, l.ct AS last_content
FROM d JOIN f ON f.user_pseudo_id = d.user_pseudo_id AND f.ga_session_id = d.ga_session_id AND f.rn = 1
LEFT JOIN l ON l.user_pseudo_id = d.user_pseudo_id AND l.ga_session_id = d.ga_session_id AND l.rn = 1
