-- Sessions reaching each shop step per session date, with step rates and purchase revenue.
WITH e AS (
  SELECT user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         event_date, event_name, event_value_in_usd
  FROM web_events WHERE event_name NOT IN ('session_start', 'first_visit')
), s AS (
  SELECT user_pseudo_id, ga_session_id, min(event_date) AS first_event_date,
         bool_or(event_name = 'view_item') AS v, bool_or(event_name = 'add_to_cart') AS c,
         bool_or(event_name = 'begin_checkout') AS k,
         bool_or(event_name = 'purchase' AND event_value_in_usd > 0) AS p,
         sum(event_value_in_usd::DECIMAL(38,18)) FILTER (WHERE event_name = 'purchase' AND event_value_in_usd > 0) AS rev
  FROM e WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL GROUP BY ALL
), d AS (
  SELECT try_strptime(first_event_date, '%Y%m%d')::DATE AS session_date, count(*)::BIGINT AS sessions,
         count(*) FILTER (WHERE v)::BIGINT AS view_item_sessions,
         count(*) FILTER (WHERE c)::BIGINT AS add_to_cart_sessions,
         count(*) FILTER (WHERE k)::BIGINT AS begin_checkout_sessions,
         count(*) FILTER (WHERE p)::BIGINT AS purchase_sessions,
         round(coalesce(sum(rev), 0), 2)::DECIMAL(28,2) AS revenue
  FROM s GROUP BY ALL
)
SELECT session_date, sessions, view_item_sessions, add_to_cart_sessions, begin_checkout_sessions, purchase_sessions,
       add_to_cart_sessions::DOUBLE / nullif(view_item_sessions, 0) AS cart_per_view,
       begin_checkout_sessions::DOUBLE / nullif(add_to_cart_sessions, 0) AS checkout_per_cart,
       purchase_sessions::DOUBLE / nullif(begin_checkout_sessions, 0) AS purchase_per_checkout,
       purchase_sessions::DOUBLE / nullif(sessions, 0) AS conversion_rate,
       revenue
FROM d
