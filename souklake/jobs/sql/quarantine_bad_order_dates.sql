-- Records whose order_date is not exactly 'yyyy-MM-dd HH:mm:ss', with the reason.
SELECT landed_at, order_id, products, customer_id, first_name, last_name, gender, age, city, email,
       phone, order_date,
       CASE WHEN order_date IS NULL OR regexp_full_match(order_date, '\s*') THEN 'missing'
            ELSE 'malformed' END AS reason
FROM order_feed
WHERE order_date IS NULL
   OR NOT regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
   OR try_strptime(order_date, '%Y-%m-%d %H:%M:%S') IS NULL
