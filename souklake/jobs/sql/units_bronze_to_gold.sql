-- Where every landed basket item went on its way to gold, for each landing day.
WITH i AS (
  SELECT d, t, sku FROM (
    SELECT CAST(landed_at AS DATE) AS d,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t,
           unnest(products) AS sku
    FROM order_feed)
), p AS (
  SELECT CAST(landed_at AS DATE) AS d, replace(product_sku, ' ', '') AS sku, count(category) AS categorised
  FROM catalog_cards GROUP BY 1, 2
), a AS (
  SELECT i.d, count(*) AS items,
         count(*) FILTER (i.t IS NULL) AS undated_items,
         count(*) FILTER (CAST(i.t AS DATE) <> i.d) AS other_day_items,
         count(*) FILTER (CAST(i.t AS DATE) = i.d AND p.sku IS NULL) AS unmatched_items,
         count(*) FILTER (CAST(i.t AS DATE) = i.d AND p.sku IS NOT NULL) AS matched_items,
         CAST(coalesce(sum(p.categorised) FILTER (CAST(i.t AS DATE) = i.d), 0) AS BIGINT) AS gold_units
  FROM i LEFT JOIN p ON i.d = p.d AND i.sku = p.sku
  GROUP BY i.d
)
SELECT f.d AS landed_on, coalesce(items, 0) AS items, coalesce(undated_items, 0) AS undated_items,
       coalesce(other_day_items, 0) AS other_day_items, coalesce(unmatched_items, 0) AS unmatched_items,
       coalesce(matched_items, 0) AS matched_items, coalesce(gold_units, 0) AS gold_units
FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS d FROM order_feed) f LEFT JOIN a ON f.d = a.d
