-- One record per order_id: the earliest landed, with the number of deliveries.
SELECT order_id, products, customer_id, first_name, last_name, gender, age, city, email, phone, order_date,
       landed_at AS first_landed_at, n AS deliveries
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn,
             count(*) OVER (PARTITION BY order_id) AS n FROM order_feed)
WHERE rn = 1
