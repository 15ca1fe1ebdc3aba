-- Page views, sessions and the sessions' purchase totals per user, day, device and place.
WITH e AS (
  SELECT event_date, event_name, user_pseudo_id, device.category AS device_category, geo.region AS region, geo.city AS city,
         CASE WHEN geo.country <> 'United States' THEN 'Outside United States' ELSE 'United States' END AS us_non_us,
         traffic_source.source AS source, traffic_source.medium AS medium,
         list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign,
         list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value AS amount,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM web_events WHERE event_date BETWEEN '20240101' AND '20240331'
), w AS (
  SELECT *, count(*) FILTER (event_name = 'page_view') OVER s AS pv,
         count(*) FILTER (event_name = 'purchase') OVER s AS donations,
         sum(amount) FILTER (event_name = 'purchase') OVER s AS total
  FROM e WHERE sid IS NOT NULL WINDOW s AS (PARTITION BY user_pseudo_id, sid)
)
SELECT strptime(event_date, '%Y%m%d')::DATE AS date, user_pseudo_id, device_category, max(source) AS session_source,
       '' AS keyword, max(medium) AS session_medium, '' AS ad_content, max(campaign) AS session_campaign,
       '' AS channel_grouping, max(pv) AS pageviews, count(DISTINCT sid) AS session_count, region, city, '' AS country,
       us_non_us, donations, CASE WHEN donations = 0 THEN 0 ELSE total END::BIGINT AS donations_amount
FROM w GROUP BY event_date, user_pseudo_id, device_category, region, city, us_non_us, donations, 17
