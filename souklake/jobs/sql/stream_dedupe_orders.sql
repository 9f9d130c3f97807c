-- Each order once, from its earliest landing.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn FROM order_feed) WHERE rn = 1
)
SELECT order_id, products, customer_id, first_name, last_name, gender, age, city, email, phone, order_date,
       landed_at AS first_landed_at
FROM first
