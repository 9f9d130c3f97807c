-- Every catalog card landed on 2024-03-06 with normalised SKU and parsed price.
SELECT replace(product_sku, ' ', '') AS product_sku,
       product_name,
       CAST(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS DOUBLE) AS product_price,
       category AS product_category,
       subcategory AS product_subcategory,
       2024 AS year, 3 AS month, 6 AS day
FROM catalog_cards
WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
