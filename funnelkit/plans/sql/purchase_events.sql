-- Purchases with a positive USD value.
SELECT user_pseudo_id || '-' || list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_key,
       event_date, event_timestamp, ecommerce.transaction_id AS transaction_id, event_value_in_usd AS value_usd
FROM web_events WHERE event_name = 'purchase' AND event_value_in_usd > 0
