-- Price versions per normalised SKU: the scrape price is the smallest parsed
-- price of the scrape; a version starts whenever it differs from the previous one.
WITH s AS (
  SELECT replace(product_sku, ' ', '') AS sku, landed_at, min(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) AS price
  FROM catalog_cards WHERE product_sku IS NOT NULL
  GROUP BY 1, 2 HAVING min(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) IS NOT NULL
), ch AS (
  SELECT *, lag(price) OVER (PARTITION BY sku ORDER BY landed_at) AS prev FROM s
), v AS (
  SELECT sku, price, landed_at FROM ch WHERE prev IS NULL OR prev <> price
)
SELECT sku AS product_sku, CAST(price AS DOUBLE) AS product_price, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY sku ORDER BY landed_at) AS valid_to,
       lead(landed_at) OVER (PARTITION BY sku ORDER BY landed_at) IS NULL AS is_current
FROM v
