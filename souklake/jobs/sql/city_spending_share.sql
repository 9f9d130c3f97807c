-- Each city's share of the 2024-03-06 gold spending by city.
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
         TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS price
  FROM catalog_cards WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), totals AS (
  SELECT i.order_id, i.customer_id, sum(p.price) AS spend
  FROM items i LEFT JOIN p ON i.sku = p.psku
  WHERE CAST(i.t AS DATE) = DATE '2024-03-06'
  GROUP BY i.order_id, i.customer_id
)
, g AS (
  SELECT c.city, CAST(sum(t.spend) AS DOUBLE) AS s
  FROM totals t JOIN cust c ON t.customer_id = c.customer_id
  GROUP BY c.city
)
SELECT city, s AS spending_by_city,
       CASE WHEN sum(s) OVER () <> 0 THEN s / sum(s) OVER () END AS share
FROM g
