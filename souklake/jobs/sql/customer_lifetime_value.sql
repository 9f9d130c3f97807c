-- Per customer: clean orders, units, spend, average order value, first and last order.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn FROM order_feed) WHERE rn = 1
), clean AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t FROM first WHERE CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
), s AS (
  SELECT replace(product_sku, ' ', '') AS sku, landed_at, min(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) AS price
  FROM catalog_cards WHERE product_sku IS NOT NULL
  GROUP BY 1, 2 HAVING min(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) IS NOT NULL
), ch AS (
  SELECT *, lag(price) OVER (PARTITION BY sku ORDER BY landed_at) AS prev FROM s
), v AS (
  SELECT sku, price, landed_at AS vf, lead(landed_at) OVER (PARTITION BY sku ORDER BY landed_at) AS vt
  FROM ch WHERE prev IS NULL OR prev <> price
), lines AS (
  SELECT order_id, t, replace(e, ' ', '') AS sku FROM (SELECT *, unnest(products) AS e FROM clean)
), pl AS (
  SELECT l.*, v.price FROM lines l LEFT JOIN v ON l.sku = v.sku AND v.vf <= l.t AND (v.vt IS NULL OR l.t < v.vt)
), ov AS (
  SELECT c.order_id, c.customer_id, c.t, c.products, coalesce(sum(pl.price), 0) AS value
  FROM clean c LEFT JOIN pl ON c.order_id = pl.order_id
  GROUP BY c.order_id, c.customer_id, c.t, c.products
)
SELECT customer_id, count(*) AS orders, CAST(sum(coalesce(len(products), 0)) AS BIGINT) AS units,
       CAST(sum(value) AS DOUBLE) AS spend, CAST(sum(value) AS DOUBLE) / count(*) AS avg_order_value,
       min(t) AS first_order, max(t) AS last_order
FROM ov WHERE customer_id IS NOT NULL GROUP BY customer_id
