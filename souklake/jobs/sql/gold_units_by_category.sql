-- Lines of 2024-03-06 landings dated 2024-03-06, counted per category
-- (count of non-NULL categories, so the NULL group shows 0).
WITH o AS (
  SELECT order_id, customer_id, products,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM order_feed WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), items AS (SELECT order_id, customer_id, t, unnest(products) AS sku FROM o),
p AS (
  SELECT replace(product_sku, ' ', '') AS psku, category
  FROM catalog_cards WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), lines AS (
  SELECT i.*, p.category FROM items i LEFT JOIN p ON i.sku = p.psku
  WHERE CAST(i.t AS DATE) = DATE '2024-03-06'
)
SELECT category AS product_category, count(category) AS products_count,
       2024 AS year, 3 AS month, 6 AS day
FROM lines GROUP BY category
