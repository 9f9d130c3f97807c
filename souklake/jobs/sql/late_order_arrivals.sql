-- Per landing day of the first delivery: orders, orders dated earlier,
-- unparsed times, and the largest delay in seconds.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn FROM order_feed) WHERE rn = 1
), clean AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t FROM first WHERE CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
), o AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS tt FROM first
)
SELECT CAST(landed_at AS DATE) AS landed_on, count(*) AS orders,
       count(*) FILTER (WHERE CAST(tt AS DATE) < CAST(landed_at AS DATE)) AS late_orders,
       count(*) FILTER (WHERE tt IS NULL) AS unparsed,
       max(CAST(floor(epoch(landed_at) - epoch(tt)) AS BIGINT)) AS max_delay_seconds
FROM o GROUP BY 1
