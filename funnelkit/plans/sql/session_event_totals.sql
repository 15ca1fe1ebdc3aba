-- Every event with its session's page views, purchases and purchase value.
WITH e AS (
  SELECT user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         event_date, event_timestamp, event_name,
         list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value AS amount
  FROM web_events
)
SELECT user_pseudo_id, ga_session_id, event_date, event_timestamp, event_name,
       count(*) FILTER (event_name = 'page_view') OVER s AS page_view_count,
       count(*) FILTER (event_name = 'purchase') OVER s AS purchases_qty,
       CASE WHEN count(*) FILTER (event_name = 'purchase') OVER s = 0 THEN 0
            ELSE sum(amount) FILTER (event_name = 'purchase') OVER s END::BIGINT AS purchases_total
FROM e WINDOW s AS (PARTITION BY user_pseudo_id, ga_session_id)
