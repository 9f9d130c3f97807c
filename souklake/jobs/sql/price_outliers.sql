-- Current products more than 5 median absolute deviations from their
-- trimmed subcategory's median price.
WITH c AS (
  SELECT *, replace(product_sku, ' ', '') AS sku, TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3)) AS price
  FROM catalog_cards WHERE product_sku IS NOT NULL
), cur AS (
  SELECT sku, trim(subcategory) AS sub, CAST(price AS DOUBLE) AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY landed_at DESC, product_name ASC NULLS FIRST,
                   product_price ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST) AS rn
    FROM c) WHERE rn = 1 AND price IS NOT NULL
), m AS (SELECT sub, median(p) AS med FROM cur GROUP BY sub),
d AS (SELECT cur.*, m.med, abs(p - m.med) AS dev FROM cur JOIN m USING (sub)),
mad AS (SELECT sub, median(dev) AS mad FROM d GROUP BY sub)
SELECT sku AS product_sku, sub AS subcategory, p AS product_price, med AS median_price, dev / mad AS score
FROM d JOIN mad USING (sub)
WHERE mad > 0 AND dev > 5 * mad
