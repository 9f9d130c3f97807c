-- Silver products of every landing day.
SELECT replace(product_sku, ' ', '') AS product_sku, product_name,
       CAST(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS DOUBLE) AS product_price, category AS product_category, subcategory AS product_subcategory,
       CAST(year(landed_at) AS INTEGER) AS year, CAST(month(landed_at) AS INTEGER) AS month,
       CAST(day(landed_at) AS INTEGER) AS day
FROM catalog_cards
