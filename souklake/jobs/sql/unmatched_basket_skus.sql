-- Basket texts equal to no normalised catalog SKU.
WITH cat AS (SELECT DISTINCT replace(product_sku, ' ', '') AS sku FROM catalog_cards WHERE product_sku IS NOT NULL),
e AS (SELECT order_id, unnest(products) AS sku FROM order_feed)
SELECT e.sku AS product_sku, count(*) AS items, count(DISTINCT order_id) AS orders,
       replace(e.sku, ' ', '') IN (SELECT sku FROM cat) AS would_match_normalised
FROM e WHERE e.sku IS NOT NULL AND e.sku NOT IN (SELECT sku FROM cat)
GROUP BY e.sku
