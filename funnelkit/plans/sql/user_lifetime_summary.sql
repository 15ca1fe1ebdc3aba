-- Per device id lifetime totals.
SELECT user_pseudo_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       count(DISTINCT event_date)::BIGINT AS active_days,
       count(DISTINCT list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value)::BIGINT AS sessions,
       count(*) FILTER (WHERE event_name = 'page_view')::BIGINT AS page_views,
       count(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS purchases,
       round(coalesce(sum(event_value_in_usd::DECIMAL(38,18))
                        FILTER (WHERE event_name = 'purchase' AND event_value_in_usd > 0), 0), 2)::DECIMAL(28,2) AS revenue
FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
