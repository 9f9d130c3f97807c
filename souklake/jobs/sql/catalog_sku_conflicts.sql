-- (normalised SKU, scrape) pairs with several names, trimmed listings or parsed prices.
SELECT replace(product_sku, ' ', '') AS product_sku, landed_at,
       count(DISTINCT product_name) AS names,
       count(DISTINCT trim(category) || chr(1) || trim(subcategory)) AS listings,
       count(DISTINCT TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) AS prices
FROM catalog_cards WHERE product_sku IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT product_name) > 1
    OR count(DISTINCT trim(category) || chr(1) || trim(subcategory)) > 1
    OR count(DISTINCT TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) > 1
