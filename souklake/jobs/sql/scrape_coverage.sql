-- Per scrape: cards, distinct SKUs, SKUs with no parsed price, SKUs new since
-- and gone since the previous scrape.
WITH sc AS (
  SELECT landed_at, count(*) AS cards, lag(landed_at) OVER (ORDER BY landed_at) AS prev
  FROM catalog_cards GROUP BY landed_at
), ss AS (
  SELECT landed_at, replace(product_sku, ' ', '') AS sku, max(TRY_CAST(replace(replace(replace(product_price, ',', '.'), 'DT', ''), ' ', '') AS DECIMAL(18,3))) AS anyp
  FROM catalog_cards WHERE product_sku IS NOT NULL GROUP BY 1, 2
)
SELECT sc.landed_at, sc.cards,
  (SELECT count(*) FROM ss WHERE ss.landed_at = sc.landed_at) AS skus,
  (SELECT count(*) FROM ss WHERE ss.landed_at = sc.landed_at AND anyp IS NULL) AS unpriced_skus,
  (SELECT count(*) FROM ss WHERE ss.landed_at = sc.landed_at
     AND NOT EXISTS (SELECT 1 FROM ss p WHERE p.landed_at = sc.prev AND p.sku = ss.sku)) AS new_skus,
  (SELECT count(*) FROM ss p WHERE p.landed_at = sc.prev
     AND NOT EXISTS (SELECT 1 FROM ss c WHERE c.landed_at = sc.landed_at AND c.sku = p.sku)) AS gone_skus
FROM sc
