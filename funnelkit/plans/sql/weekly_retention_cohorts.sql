-- Devices by the Monday-start week of their first active shard date, and how many are active in each later week.
WITH a AS (
  SELECT DISTINCT user_pseudo_id, date_trunc('week', try_strptime(event_date, '%Y%m%d'))::DATE AS wk
  FROM web_events
  WHERE user_pseudo_id IS NOT NULL AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
), c AS (
  SELECT user_pseudo_id, min(wk) AS cw FROM a GROUP BY 1
), r AS (
  SELECT c.cw AS cohort_week, (datediff('day', c.cw, a.wk) // 7)::BIGINT AS week_number, count(*)::BIGINT AS active_devices
  FROM a JOIN c USING (user_pseudo_id) GROUP BY 1, 2
), z AS (
  SELECT cw AS cohort_week, count(*)::BIGINT AS cohort_devices FROM c GROUP BY 1
)
SELECT r.cohort_week, r.week_number, r.active_devices, z.cohort_devices,
       r.active_devices::DOUBLE / z.cohort_devices AS retention
FROM r JOIN z USING (cohort_week)
