-- One line per basket element of orders landed on 2024-03-06, left-joined to
-- every catalog card of that day whose normalised SKU equals the basket text.
WITH o AS (
  SELECT order_id, customer_id, products,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM order_feed
  WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), items AS (
  SELECT order_id, customer_id, t, unnest(products) AS sku FROM o
), p AS (
  SELECT replace(product_sku, ' ', '') AS psku,
         TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS price,
         category, subcategory
  FROM catalog_cards
  WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
)
SELECT i.order_id, i.customer_id, i.t AS order_date, i.sku AS product_sku,
       CAST(p.price AS DOUBLE) AS product_price, p.category AS product_category,
       p.subcategory AS product_subcategory,
       CAST(year(i.t) AS INTEGER) AS year, CAST(month(i.t) AS INTEGER) AS month,
       CAST(day(i.t) AS INTEGER) AS day
FROM items i LEFT JOIN p ON i.sku = p.psku
