-- Gold units by category of every landing day D: lines of orders landed and
-- dated on D, matched to the cards landed on D, counted per category.
WITH o AS (
  SELECT CAST(landed_at AS DATE) AS d, products, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t FROM order_feed
), items AS (SELECT d, t, unnest(products) AS sku FROM o),
p AS (SELECT CAST(landed_at AS DATE) AS d, replace(product_sku, ' ', '') AS psku, category FROM catalog_cards)
SELECT p.category AS product_category, count(p.category) AS products_count,
       CAST(year(i.d) AS INTEGER) AS year, CAST(month(i.d) AS INTEGER) AS month, CAST(day(i.d) AS INTEGER) AS day
FROM items i LEFT JOIN p ON i.d = p.d AND i.sku = p.psku
WHERE CAST(i.t AS DATE) = i.d
GROUP BY p.category, i.d
