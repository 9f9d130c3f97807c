-- Every catalog card with the year, month, day and hour of its landing time.
SELECT product_sku, product_name, product_price, category, subcategory,
       CAST(year(landed_at) AS INTEGER) AS year, CAST(month(landed_at) AS INTEGER) AS month,
       CAST(day(landed_at) AS INTEGER) AS day, CAST(hour(landed_at) AS INTEGER) AS hour
FROM catalog_cards
