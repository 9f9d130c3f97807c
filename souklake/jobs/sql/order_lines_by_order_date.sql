-- Lines of orders dated 2024-03-06 that landed on 2024-03-06 or 2024-03-07,
-- priced from the catalog cards landed on 2024-03-06.
WITH o AS (
  SELECT order_id, customer_id, products,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM order_feed
  WHERE CAST(landed_at AS DATE) BETWEEN DATE '2024-03-06' AND DATE '2024-03-07'
), items AS (
  SELECT order_id, customer_id, t, unnest(products) AS sku FROM o
  WHERE CAST(t AS DATE) = DATE '2024-03-06'
), p AS (
  SELECT replace(product_sku, ' ', '') AS psku,
         TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS price,
         category, subcategory
  FROM catalog_cards WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
)
SELECT i.order_id, i.customer_id, i.t AS order_date, i.sku AS product_sku,
       CAST(p.price AS DOUBLE) AS product_price, p.category AS product_category,
       p.subcategory AS product_subcategory,
       2024 AS year, 3 AS month, 6 AS day
FROM items i LEFT JOIN p ON i.sku = p.psku
