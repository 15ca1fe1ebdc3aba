-- Distinct pages and counted events per session.
WITH e AS (
  SELECT user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url
  FROM web_events WHERE event_name NOT IN ('session_start', 'first_visit', 'view_size_guide')
)
SELECT user_pseudo_id, ga_session_id, count(DISTINCT url)::BIGINT AS pages, count(*)::BIGINT AS event_count,
       (count(*) = 1)::INT AS bounce, (count(DISTINCT url) = 1)::INT AS single_page
FROM e WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL GROUP BY ALL
