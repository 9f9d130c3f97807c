-- Seconds between consecutive clean orders of each customer.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn FROM order_feed) WHERE rn = 1
), clean AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t FROM first WHERE CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
), g AS (
  SELECT customer_id,
         epoch(t) - epoch(lag(t) OVER (PARTITION BY customer_id ORDER BY t, order_id)) AS gap
  FROM clean WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(gap) AS gaps, avg(gap) AS mean_gap_seconds,
       CAST(min(gap) AS BIGINT) AS min_gap_seconds, CAST(max(gap) AS BIGINT) AS max_gap_seconds
FROM g GROUP BY customer_id HAVING count(gap) >= 1
