-- Units of a product ordered in the day before and the day after each of its price changes.
WITH s AS (
  SELECT replace(product_sku, ' ', '') AS sku, landed_at, min(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) AS price
  FROM catalog_cards WHERE product_sku IS NOT NULL
  GROUP BY 1, 2 HAVING min(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) IS NOT NULL
), changes AS (
  SELECT sku, landed_at AS changed_at, price, lag(price) OVER (PARTITION BY sku ORDER BY landed_at) AS old FROM s
  QUALIFY old <> price
), units AS (
  SELECT t, replace(sku, ' ', '') AS sku FROM (
    SELECT CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t, unnest(products) AS sku
    FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at) = 1))
)
SELECT c.sku AS product_sku, c.changed_at, CAST(c.old AS DOUBLE) AS old_price, CAST(c.price AS DOUBLE) AS new_price,
       count(u.t) FILTER (u.t < c.changed_at) AS units_before, count(u.t) FILTER (u.t >= c.changed_at) AS units_after
FROM changes c
LEFT JOIN units u ON u.sku = c.sku AND u.t >= c.changed_at - INTERVAL 24 HOURS AND u.t < c.changed_at + INTERVAL 24 HOURS
GROUP BY ALL
