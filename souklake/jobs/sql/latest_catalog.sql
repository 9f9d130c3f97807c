-- Per normalised SKU, the card of its latest scrape (ties: smallest name, price
-- text, category, subcategory, NULL first) with its first and last landing.
WITH c AS (
  SELECT *, replace(product_sku, ' ', '') AS sku, TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS price
  FROM catalog_cards WHERE product_sku IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY landed_at DESC, product_name ASC NULLS FIRST,
                 product_price ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST) AS rn,
         min(landed_at) OVER (PARTITION BY sku) AS fs
  FROM c
)
SELECT sku AS product_sku, product_name, CAST(price AS DOUBLE) AS product_price,
       category AS product_category, subcategory AS product_subcategory, fs AS first_seen, landed_at AS last_seen
FROM r WHERE rn = 1
