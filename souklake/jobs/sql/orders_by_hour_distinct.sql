-- Distinct orders among the lines of 2024-03-06 landings dated that day, per hour.
WITH o AS (
  SELECT order_id, products,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM order_feed WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), items AS (SELECT order_id, t, unnest(products) AS sku FROM o)
SELECT count(DISTINCT order_id) AS orders_count, CAST(hour(t) AS INTEGER) AS order_hour,
       2024 AS year, 3 AS month, 6 AS day
FROM items WHERE CAST(t AS DATE) = DATE '2024-03-06'
GROUP BY hour(t)
