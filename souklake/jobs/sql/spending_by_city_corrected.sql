-- As the gold spending by city of 2024-03-06, but each normalised SKU priced
-- once from the day's latest scrape, prices stripped of every Unicode space and
-- basket SKUs normalised before matching.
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
latest AS (
  SELECT * FROM (
    SELECT *, replace(product_sku, ' ', '') AS psku,
           row_number() OVER (PARTITION BY replace(product_sku, ' ', '')
                              ORDER BY landed_at DESC, product_name ASC NULLS FIRST,
                                       product_price ASC NULLS FIRST, category ASC NULLS FIRST,
                                       subcategory ASC NULLS FIRST) AS rn
    FROM catalog_cards
    WHERE CAST(landed_at AS DATE) = DATE '2024-03-06' AND product_sku IS NOT NULL)
  WHERE rn = 1
), p AS (
  SELECT psku,
         TRY_CAST(regexp_replace(replace(replace(product_price, ',', '.'), 'DT', ''), '[\s\p{Z}]', '', 'g') AS DECIMAL(18,3)) AS price
  FROM latest
), totals AS (
  SELECT i.order_id, i.customer_id, sum(p.price) AS spend
  FROM items i LEFT JOIN p ON replace(i.sku, ' ', '') = p.psku
  WHERE CAST(i.t AS DATE) = DATE '2024-03-06'
  GROUP BY i.order_id, i.customer_id
)
SELECT c.city, CAST(sum(t.spend) AS DOUBLE) AS spending_by_city, 2024 AS year, 3 AS month, 6 AS day
FROM totals t JOIN cust c ON t.customer_id = c.customer_id
GROUP BY c.city
