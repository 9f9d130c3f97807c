-- Orders occurring in more than one feed row.
SELECT order_id, count(*) AS deliveries, count(DISTINCT landed_at) AS landings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT to_json({'p': products, 'c': customer_id, 'f': first_name, 'l': last_name, 'g': gender,
                               'a': age, 'ci': city, 'e': email, 'ph': phone, 'd': order_date})) = 1 AS identical
FROM order_feed GROUP BY order_id HAVING count(*) > 1
