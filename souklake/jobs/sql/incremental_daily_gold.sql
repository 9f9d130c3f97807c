-- Gold spending by city of every landing day D (orders landed on D and dated
-- D, priced from cards landed on D, customers of D's landings).
WITH o AS (
  SELECT *, CAST(landed_at AS DATE) AS d, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t FROM order_feed
), cust AS (
  SELECT d, customer_id, city FROM (
    SELECT *, row_number() OVER (
        PARTITION BY d, customer_id
        ORDER BY t DESC NULLS LAST, order_id ASC NULLS FIRST, first_name ASC NULLS FIRST,
                 last_name ASC NULLS FIRST, gender ASC NULLS FIRST, age ASC NULLS FIRST,
                 city ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST) AS rn
    FROM o) WHERE rn = 1
), items AS (SELECT d, order_id, customer_id, t, unnest(products) AS sku FROM o),
p AS (
  SELECT CAST(landed_at AS DATE) AS d, replace(product_sku, ' ', '') AS psku, TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS price FROM catalog_cards
), totals AS (
  SELECT i.d, i.order_id, i.customer_id, sum(p.price) AS spend
  FROM items i LEFT JOIN p ON i.d = p.d AND i.sku = p.psku
  WHERE CAST(i.t AS DATE) = i.d
  GROUP BY i.d, i.order_id, i.customer_id
)
SELECT c.city, CAST(sum(t.spend) AS DOUBLE) AS spending_by_city,
       CAST(year(t.d) AS INTEGER) AS year, CAST(month(t.d) AS INTEGER) AS month, CAST(day(t.d) AS INTEGER) AS day
FROM totals t JOIN cust c ON t.d = c.d AND t.customer_id = c.customer_id
GROUP BY c.city, t.d
