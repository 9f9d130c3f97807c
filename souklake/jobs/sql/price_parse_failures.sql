-- Price texts that do not parse, grouped by text (NULL is one group).
SELECT product_price, count(*) AS cards, count(DISTINCT replace(product_sku, ' ', '')) AS skus,
       coalesce(TRY_CAST(regexp_replace(replace(replace(product_price, ',', '.'), 'DT', ''), '[\s\p{Z}]', '', 'g') AS DECIMAL(18,3)) IS NOT NULL, false) AS parses_with_unicode_spaces
FROM catalog_cards
WHERE TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) IS NULL
GROUP BY product_price
