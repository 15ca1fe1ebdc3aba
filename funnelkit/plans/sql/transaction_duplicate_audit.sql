-- Transaction ids on two or more purchase events.
WITH p AS (
  SELECT user_pseudo_id || '-' || list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_key,
         ecommerce.transaction_id AS transaction_id, event_value_in_usd AS v
  FROM web_events WHERE event_name = 'purchase' AND event_value_in_usd > 0 AND ecommerce.transaction_id IS NOT NULL
)
SELECT transaction_id, count(*)::BIGINT AS events, count(DISTINCT session_key)::BIGINT AS sessions,
       round(sum(v::DECIMAL(38,18)), 2)::DECIMAL(28,2) AS total_usd,
       round(sum(v::DECIMAL(38,18)) - max(v)::DECIMAL(38,18), 2)::DECIMAL(28,2) AS excess_usd
FROM p GROUP BY ALL HAVING count(*) >= 2
