-- Events whose first portal parameter is retail.
SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location
FROM web_events
WHERE list_filter(event_params, lambda p: p.key = 'portal')[1].value.string_value = 'retail'
