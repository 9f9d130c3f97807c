-- Basket items and distinct orders landed on 2024-03-06 per landing hour, order
-- date and order hour (order time parsed strictly, else NULL).
WITH o AS (
  SELECT hour(landed_at) AS landing_hour, order_id, products,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM order_feed WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), items AS (SELECT landing_hour, order_id, t, unnest(products) AS e FROM o)
SELECT CAST(landing_hour AS INTEGER) AS landing_hour, CAST(t AS DATE) AS order_day,
       CAST(hour(t) AS INTEGER) AS order_hour, count(*) AS items, count(DISTINCT order_id) AS orders
FROM items GROUP BY 1, 2, 3
