-- Lines of 2024-03-06 landings dated 2024-03-06, counted per hour of order time.
WITH o AS (
  SELECT order_id, products,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM order_feed WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), items AS (SELECT order_id, t, unnest(products) AS sku FROM o),
p AS (
  SELECT replace(product_sku, ' ', '') AS psku
  FROM catalog_cards WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), lines AS (
  SELECT i.* FROM items i LEFT JOIN p ON i.sku = p.psku
  WHERE CAST(i.t AS DATE) = DATE '2024-03-06'
)
SELECT count(order_id) AS orders_count, CAST(hour(t) AS INTEGER) AS order_hour,
       2024 AS year, 3 AS month, 6 AS day
FROM lines GROUP BY hour(t)
