-- City versions per customer from order records (city trimmed, lower case),
-- ordered by order time then order_id; a version starts when the city changes.
WITH e AS (
  SELECT customer_id, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t, order_id, lower(trim(city)) AS city FROM order_feed
  WHERE customer_id IS NOT NULL AND city IS NOT NULL AND (CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL
), c AS (
  SELECT *, lag(city) OVER (PARTITION BY customer_id ORDER BY t, order_id) AS prev FROM e
), v AS (SELECT * FROM c WHERE prev IS NULL OR prev <> city)
SELECT customer_id, city, t AS valid_from,
       lead(t) OVER (PARTITION BY customer_id ORDER BY t, order_id) AS valid_to,
       lead(t) OVER (PARTITION BY customer_id ORDER BY t, order_id) IS NULL AS is_current
FROM v
