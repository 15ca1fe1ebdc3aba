-- Sessions per shop step, units and revenue of each product.
WITH e AS (
  SELECT *, CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL THEN (user_pseudo_id, ga_session_id) END AS s
  FROM (SELECT user_pseudo_id, ga_session_id, event_name, unnest(items, recursive := true) FROM event_items)
  WHERE item_id IS NOT NULL
), viewers AS (SELECT DISTINCT item_id, s FROM e WHERE event_name = 'view_item' AND s IS NOT NULL),
buyers AS (SELECT DISTINCT item_id, s FROM e WHERE event_name = 'purchase' AND s IS NOT NULL),
both_steps AS (SELECT item_id, count(*) AS n FROM viewers JOIN buyers USING (item_id, s) GROUP BY item_id),
per_item AS (
  SELECT item_id, max(item_name) AS item_name,
         count(DISTINCT s) FILTER (event_name = 'view_item') AS viewed,
         count(DISTINCT s) FILTER (event_name = 'add_to_cart') AS carted,
         count(DISTINCT s) FILTER (event_name = 'begin_checkout') AS checked_out,
         count(DISTINCT s) FILTER (event_name = 'purchase') AS bought,
         coalesce(sum(quantity) FILTER (event_name = 'purchase'), 0)::BIGINT AS units,
         coalesce(sum(price_in_usd::DECIMAL(18,6) * quantity) FILTER (event_name = 'purchase'), 0) AS revenue
  FROM e GROUP BY item_id
)
SELECT item_id, item_name, viewed, carted, checked_out, bought,
       CASE WHEN viewed > 0 THEN round(coalesce(n, 0)::DECIMAL(18,0) / viewed, 4) END AS buy_rate, units, round(revenue, 2) AS revenue
FROM per_item LEFT JOIN both_steps USING (item_id)
