-- Per shard row checks.
SELECT event_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE user_pseudo_id IS NULL)::BIGINT AS missing_user,
       count(*) FILTER (WHERE list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NULL)::BIGINT AS missing_session,
       count(*) FILTER (WHERE device.web_info.hostname IS NULL)::BIGINT AS missing_host,
       count(*) FILTER (WHERE list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value IS NULL)::BIGINT AS missing_location,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_events w2 WHERE w2.event_date = w.event_date)))::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE event_name = 'purchase' AND event_value_in_usd IS NULL)::BIGINT AS purchases_without_value,
       count(*) FILTER (WHERE event_name = 'purchase' AND event_value_in_usd <= 0)::BIGINT AS nonpositive_value
FROM web_events w GROUP BY event_date
