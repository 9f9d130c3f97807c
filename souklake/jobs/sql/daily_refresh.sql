-- The stored order lines after refreshing every landing day D: lines of orders
-- landed on D priced from cards landed on D, partitioned by order date and D.
WITH o AS (
  SELECT CAST(landed_at AS DATE) AS d, order_id, customer_id, products,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM order_feed
), items AS (SELECT d, order_id, customer_id, t, unnest(products) AS sku FROM o),
p AS (
  SELECT CAST(landed_at AS DATE) AS d, replace(product_sku, ' ', '') AS psku,
         TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS price,
         category, subcategory
  FROM catalog_cards
)
SELECT i.order_id, i.customer_id, i.t AS order_date, i.sku AS product_sku,
       CAST(p.price AS DOUBLE) AS product_price, p.category AS product_category,
       p.subcategory AS product_subcategory,
       CAST(year(i.t) AS INTEGER) AS year, CAST(month(i.t) AS INTEGER) AS month,
       CAST(day(i.t) AS INTEGER) AS day, i.d AS landed_on
FROM items i LEFT JOIN p ON i.d = p.d AND i.sku = p.psku
