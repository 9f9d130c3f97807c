-- Unordered pairs of normalised SKUs that occur together in at least five
-- deduplicated orders (each order's distinct SKUs).
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn FROM order_feed) WHERE rn = 1
), items AS (
  SELECT DISTINCT order_id, replace(e, ' ', '') AS sku FROM (SELECT order_id, unnest(products) AS e FROM first)
  WHERE e IS NOT NULL
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY 1, 2 HAVING count(*) >= 5
