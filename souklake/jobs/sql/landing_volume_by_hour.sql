-- Per landing hour: records, distinct orders, repeats, late, unparsed, empty baskets.
SELECT date_trunc('hour', landed_at) AS landing_hour, count(*) AS records,
       count(DISTINCT order_id) AS orders, count(*) - count(DISTINCT order_id) AS repeated,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END) < date_trunc('hour', landed_at) - INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS unparsed,
       count(*) FILTER (WHERE products IS NULL OR len(products) = 0) AS empty_baskets
FROM order_feed GROUP BY 1
