-- Customers of the orders landed on 2024-03-06: per customer_id the fields of
-- the latest parsed order time (unparsed last), then lowest order_id, then the
-- other fields ascending with NULL first.
WITH o AS (
  SELECT *,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM order_feed
  WHERE CAST(landed_at AS DATE) = DATE '2024-03-06'
), r AS (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY t DESC NULLS LAST, order_id ASC NULLS FIRST, first_name ASC NULLS FIRST,
               last_name ASC NULLS FIRST, gender ASC NULLS FIRST, age ASC NULLS FIRST,
               city ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST) AS rn
  FROM o
)
SELECT customer_id, first_name, last_name, gender, age, city, email, phone,
       2024 AS year, 3 AS month, 6 AS day
FROM r WHERE rn = 1
