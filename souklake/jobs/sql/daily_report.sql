-- Report of 2024-03-06 as one long table: categories, cities by spending,
-- hours, and the units total.
WITH o AS (
  SELECT *,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM order_feed WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), cust AS (
  SELECT customer_id, city FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY t DESC NULLS LAST, order_id ASC NULLS FIRST, first_name ASC NULLS FIRST,
                 last_name ASC NULLS FIRST, gender ASC NULLS FIRST, age ASC NULLS FIRST,
                 city ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST) AS rn
    FROM o) WHERE rn = 1
), items AS (SELECT order_id, customer_id, t, unnest(products) AS sku FROM o),
p AS (
  SELECT replace(product_sku, ' ', '') AS psku,
         TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS price,
         category
  FROM catalog_cards WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), lines AS (
  SELECT i.*, p.price, p.category FROM items i LEFT JOIN p ON i.sku = p.psku
  WHERE CAST(i.t AS DATE) = DATE '2024-03-06'
), units AS (
  SELECT category, count(category) AS n FROM lines GROUP BY category
), totals AS (
  SELECT order_id, customer_id, sum(price) AS spend FROM lines GROUP BY order_id, customer_id
), spending AS (
  SELECT c.city, sum(t.spend) AS s FROM totals t JOIN cust c ON t.customer_id = c.customer_id GROUP BY c.city
), hours AS (
  SELECT hour(t) AS h, count(order_id) AS n FROM lines GROUP BY hour(t)
)
SELECT 'units_by_category' AS section, category AS label, CAST(n AS DOUBLE) AS value,
       CAST(row_number() OVER (ORDER BY category ASC NULLS FIRST) AS INTEGER) AS position
FROM units
UNION ALL
SELECT 'spending_by_city', city, CAST(s AS DOUBLE),
       CAST(row_number() OVER (ORDER BY s DESC NULLS LAST, city ASC NULLS FIRST) AS INTEGER)
FROM spending
UNION ALL
SELECT 'orders_by_hour', CAST(h AS VARCHAR), CAST(n AS DOUBLE),
       CAST(row_number() OVER (ORDER BY h) AS INTEGER)
FROM hours
UNION ALL
SELECT 'units_total', NULL, CAST(coalesce(sum(n), 0) AS DOUBLE), 1 FROM units
