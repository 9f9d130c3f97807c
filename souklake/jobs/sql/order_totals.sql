-- Per (order_id, customer_id) among the day's lines dated 2024-03-06: exact
-- decimal sum of prices (NULL when all are NULL) and number of lines.
WITH o AS (
  SELECT order_id, customer_id, products,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM order_feed WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), items AS (SELECT order_id, customer_id, t, unnest(products) AS sku FROM o),
p AS (
  SELECT replace(product_sku, ' ', '') AS psku,
         TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS price
  FROM catalog_cards WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), lines AS (
  SELECT i.*, p.price FROM items i LEFT JOIN p ON i.sku = p.psku
  WHERE CAST(i.t AS DATE) = DATE '2024-03-06'
)
SELECT order_id, customer_id, CAST(sum(price) AS DOUBLE) AS spending_per_order, count(*) AS lines
FROM lines GROUP BY order_id, customer_id
