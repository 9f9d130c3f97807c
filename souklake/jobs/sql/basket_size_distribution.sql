-- Deduplicated orders per (basket size, distinct normalised SKUs).
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn FROM order_feed) WHERE rn = 1
), clean AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t FROM first WHERE CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
)
SELECT CAST(coalesce(len(products), 0) AS INTEGER) AS items,
       CAST(coalesce(len(list_distinct(list_filter(list_transform(products, lambda x: replace(x, ' ', '')), lambda x: x IS NOT NULL))), 0) AS INTEGER) AS distinct_skus,
       count(*) AS orders
FROM first GROUP BY 1, 2
