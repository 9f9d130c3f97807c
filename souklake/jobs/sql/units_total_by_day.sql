-- For every landing day D: lines of orders landed on D and dated D whose SKU
-- matches a card landed on D with a non-NULL category.
WITH o AS (
  SELECT CAST(landed_at AS DATE) AS d, order_id, products,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM order_feed
), items AS (SELECT d, t, unnest(products) AS sku FROM o),
p AS (
  SELECT CAST(landed_at AS DATE) AS d, replace(product_sku, ' ', '') AS psku, category
  FROM catalog_cards
), counted AS (
  SELECT i.d, count(p.category) AS n
  FROM items i LEFT JOIN p ON i.d = p.d AND i.sku = p.psku
  WHERE CAST(i.t AS DATE) = i.d
  GROUP BY i.d
)
SELECT days.d AS day, CAST(coalesce(counted.n, 0) AS BIGINT) AS units_total
FROM (SELECT DISTINCT d FROM o) days LEFT JOIN counted ON days.d = counted.d
