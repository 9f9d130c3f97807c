-- Deduplicated orders per trimmed city with their spend at the prices in force.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn FROM order_feed) WHERE rn = 1
), o AS (SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t FROM first),
s AS (
  SELECT replace(product_sku, ' ', '') AS sku, landed_at, min(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) AS price
  FROM catalog_cards WHERE product_sku IS NOT NULL
  GROUP BY 1, 2 HAVING min(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) IS NOT NULL
), ch AS (
  SELECT *, lag(price) OVER (PARTITION BY sku ORDER BY landed_at) AS prev FROM s
), v AS (
  SELECT sku, price, landed_at AS vf, lead(landed_at) OVER (PARTITION BY sku ORDER BY landed_at) AS vt
  FROM ch WHERE prev IS NULL OR prev <> price
), lines AS (
  SELECT order_id, t, replace(e, ' ', '') AS sku FROM (SELECT *, unnest(products) AS e FROM o)
), pl AS (
  SELECT l.order_id, sum(v.price) AS value FROM lines l
  JOIN v ON l.sku = v.sku AND v.vf <= l.t AND (v.vt IS NULL OR l.t < v.vt)
  GROUP BY l.order_id
)
SELECT trim(o.city) AS city, count(*) AS orders, CAST(coalesce(sum(pl.value), 0) AS DOUBLE) AS spend
FROM o LEFT JOIN pl ON o.order_id = pl.order_id
GROUP BY 1
