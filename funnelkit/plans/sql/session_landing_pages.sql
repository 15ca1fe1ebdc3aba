-- First non-NULL page-view title and URL per session with a counted event.
WITH e AS (
  SELECT user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         event_name, event_timestamp AS ts, event_bundle_sequence_id AS b, batch_event_index AS i,
         list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS title,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url
  FROM web_events WHERE event_name NOT IN ('session_start', 'first_visit', 'view_size_guide')
)
SELECT user_pseudo_id, ga_session_id,
       first(title ORDER BY ts, b NULLS FIRST, i NULLS FIRST, title)
         FILTER (WHERE event_name = 'page_view' AND title IS NOT NULL) AS landing_title,
       first(url ORDER BY ts, b NULLS FIRST, i NULLS FIRST, url)
         FILTER (WHERE event_name = 'page_view' AND url IS NOT NULL) AS landing_url
FROM e WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL GROUP BY ALL
