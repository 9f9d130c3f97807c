-- Per landing day and trimmed subcategory, over each SKU's card of the day's
-- latest scrape with a parsed price: count, min, max, mean and median price.
WITH c AS (
  SELECT *, CAST(landed_at AS DATE) AS d, replace(product_sku, ' ', '') AS sku, TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS price
  FROM catalog_cards WHERE product_sku IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY d, sku ORDER BY landed_at DESC, product_name ASC NULLS FIRST,
                 product_price ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST) AS rn
  FROM c
)
SELECT d AS day, trim(subcategory) AS subcategory, count(*) AS products,
       CAST(min(price) AS DOUBLE) AS min_price, CAST(max(price) AS DOUBLE) AS max_price,
       avg(CAST(price AS DOUBLE)) AS mean_price, median(CAST(price AS DOUBLE)) AS median_price
FROM r WHERE rn = 1 AND price IS NOT NULL
GROUP BY 1, 2
