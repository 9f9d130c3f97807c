-- Per scrape and trimmed category: distinct SKUs and those shown 'Sur commande'.
SELECT landed_at, trim(category) AS category,
       count(DISTINCT replace(product_sku, ' ', '')) AS products,
       count(DISTINCT CASE WHEN lower(trim(product_price)) = 'sur commande' THEN replace(product_sku, ' ', '') END) AS on_order,
       count(DISTINCT CASE WHEN lower(trim(product_price)) = 'sur commande' THEN replace(product_sku, ' ', '') END)
         / count(DISTINCT replace(product_sku, ' ', '')) AS share
FROM catalog_cards WHERE product_sku IS NOT NULL
GROUP BY 1, 2
