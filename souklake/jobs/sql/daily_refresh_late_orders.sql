-- The three gold tables of every order date. A date's orders are those placed on it that
-- landed on it or the day after; its catalog is what was scraped on it.
WITH o AS (
  SELECT * FROM (
    SELECT *, CAST(landed_at AS DATE) AS landed_on,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t
    FROM order_feed)
  WHERE landed_on - CAST(t AS DATE) IN (0, 1)
), lines AS (
  SELECT CAST(i.t AS DATE) AS d, hour(i.t) AS h, i.customer_id, p.category,
         TRY_CAST(replace(replace(replace(p.product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS price
  FROM (SELECT t, customer_id, unnest(products) AS sku FROM o) i
  LEFT JOIN catalog_cards p
    ON replace(p.product_sku, ' ', '') = i.sku AND CAST(p.landed_at AS DATE) = CAST(i.t AS DATE)
), customers AS (
  SELECT CAST(t AS DATE) AS d, customer_id, city FROM o
  QUALIFY row_number() OVER (
    PARTITION BY CAST(t AS DATE), customer_id
    ORDER BY t DESC, order_id ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
             gender ASC NULLS FIRST, age ASC NULLS FIRST, city ASC NULLS FIRST, email ASC NULLS FIRST,
             phone ASC NULLS FIRST) = 1
), gold AS (
  SELECT d, 'units_by_category' AS section, category AS label, CAST(count(category) AS DOUBLE) AS value
  FROM lines GROUP BY d, category
  UNION ALL
  SELECT l.d, 'spending_by_city', c.city, CAST(sum(l.price) AS DOUBLE)
  FROM lines l JOIN customers c ON l.d = c.d AND l.customer_id = c.customer_id
  GROUP BY l.d, c.city
  UNION ALL
  SELECT d, 'orders_by_hour', CAST(h AS VARCHAR), CAST(count(*) AS DOUBLE) FROM lines GROUP BY d, h
)
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day, section, label, value
FROM gold
