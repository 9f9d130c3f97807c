-- Consecutive price versions of a SKU with old and new price and percent change.
WITH s AS (
  SELECT replace(product_sku, ' ', '') AS sku, landed_at, min(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) AS price
  FROM catalog_cards WHERE product_sku IS NOT NULL
  GROUP BY 1, 2 HAVING min(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) IS NOT NULL
), ch AS (
  SELECT *, lag(price) OVER (PARTITION BY sku ORDER BY landed_at) AS prev FROM s
), v AS (
  SELECT sku, price, landed_at, lag(price) OVER (PARTITION BY sku ORDER BY landed_at) AS old
  FROM ch WHERE prev IS NULL OR prev <> price
)
SELECT sku AS product_sku, landed_at AS changed_at, CAST(old AS DOUBLE) AS old_price,
       CAST(price AS DOUBLE) AS new_price,
       CASE WHEN old <> 0 THEN (CAST(price AS DOUBLE) - CAST(old AS DOUBLE)) / CAST(old AS DOUBLE) * 100 END AS pct_change
FROM v WHERE old IS NOT NULL
