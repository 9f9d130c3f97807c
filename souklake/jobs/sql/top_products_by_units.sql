-- Ten best-selling normalised SKUs per order day (ties by SKU).
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn FROM order_feed) WHERE rn = 1
), clean AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t FROM first WHERE CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
), u AS (
  SELECT CAST(t AS DATE) AS d, replace(e, ' ', '') AS sku, count(*) AS units
  FROM (SELECT t, unnest(products) AS e FROM clean) WHERE e IS NOT NULL GROUP BY 1, 2
)
SELECT d AS order_day, CAST(r AS INTEGER) AS rank, sku AS product_sku, units FROM (
  SELECT *, row_number() OVER (PARTITION BY d ORDER BY units DESC, sku ASC) AS r FROM u) WHERE r <= 10
