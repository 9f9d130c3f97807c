-- Deduplicated orders replayed by landing hour with a one-day watermark on
-- order time; units per order day and current trimmed category.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn FROM order_feed) WHERE rn = 1
), cur AS (
  SELECT sku, trim(category) AS cat FROM (
    SELECT *, replace(product_sku, ' ', '') AS sku,
           row_number() OVER (PARTITION BY replace(product_sku, ' ', '') ORDER BY landed_at DESC,
             product_name ASC NULLS FIRST, product_price ASC NULLS FIRST, category ASC NULLS FIRST,
             subcategory ASC NULLS FIRST) AS rn
    FROM catalog_cards WHERE product_sku IS NOT NULL) WHERE rn = 1
), e AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t, date_trunc('hour', landed_at) AS lh FROM first
), h AS (
  SELECT lh, max(t) AS hmax FROM e WHERE t IS NOT NULL GROUP BY lh
), wm AS (
  SELECT lh, max(hmax) OVER (ORDER BY lh ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOUR AS wm FROM h
), kept AS (
  SELECT e.* FROM e JOIN wm USING (lh) WHERE e.t IS NOT NULL AND (wm.wm IS NULL OR e.t >= wm.wm)
), items AS (
  SELECT CAST(t AS DATE) AS d, replace(x, ' ', '') AS sku FROM (SELECT t, unnest(products) AS x FROM kept)
)
SELECT d AS order_day, cur.cat AS product_category, count(*) AS units
FROM items LEFT JOIN cur ON items.sku = cur.sku GROUP BY 1, 2
