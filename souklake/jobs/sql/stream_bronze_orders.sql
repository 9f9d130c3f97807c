-- Every landed order record with its landing date and hour.
SELECT order_id, products, customer_id, first_name, last_name, gender, age, city, email, phone, order_date,
       CAST(landed_at AS DATE) AS landed_on, CAST(hour(landed_at) AS INTEGER) AS hour
FROM order_feed
