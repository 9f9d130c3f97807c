-- Hourly event-time windows of the feed replayed landing hour by landing hour:
-- a row is late when its order time is below (largest order time of earlier
-- landing hours) - 2 hours.
WITH e AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t, date_trunc('hour', landed_at) AS lh FROM order_feed
), h AS (
  SELECT lh, max(t) AS hmax FROM e WHERE t IS NOT NULL GROUP BY lh
), wm AS (
  SELECT lh, max(hmax) OVER (ORDER BY lh ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS wm FROM h
), kept AS (
  SELECT e.* FROM e JOIN wm USING (lh) WHERE e.t IS NOT NULL AND (wm.wm IS NULL OR e.t >= wm.wm)
)
SELECT date_trunc('hour', t) AS window_start, count(*) AS records, count(DISTINCT order_id) AS orders,
       sum(coalesce(len(products), 0)) AS units
FROM kept GROUP BY 1
