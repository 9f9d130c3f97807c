-- Units and revenue per order day and the trimmed category of the SKU's latest card.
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
  SELECT order_id, customer_id, t, replace(e, ' ', '') AS sku FROM (SELECT *, unnest(products) AS e FROM clean)
), pl AS (
  SELECT l.*, v.price FROM lines l LEFT JOIN v ON l.sku = v.sku AND v.vf <= l.t AND (v.vt IS NULL OR l.t < v.vt)
), cur AS (
  SELECT sku, trim(category) AS cat FROM (
    SELECT *, replace(product_sku, ' ', '') AS sku,
           row_number() OVER (PARTITION BY replace(product_sku, ' ', '') ORDER BY landed_at DESC,
             product_name ASC NULLS FIRST, product_price ASC NULLS FIRST, category ASC NULLS FIRST,
             subcategory ASC NULLS FIRST) AS rn
    FROM catalog_cards WHERE product_sku IS NOT NULL) WHERE rn = 1
)
SELECT CAST(pl.t AS DATE) AS order_day, cur.cat AS product_category, count(*) AS units,
       CAST(coalesce(sum(pl.price), 0) AS DOUBLE) AS revenue
FROM pl LEFT JOIN cur ON pl.sku = cur.sku
GROUP BY 1, 2
