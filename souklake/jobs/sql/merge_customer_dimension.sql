-- Seed customers, overwritten by each customer's row of the latest landing day
-- whose orders carried it (fields of that day's latest order).
WITH o AS (
  SELECT *, CAST(landed_at AS DATE) AS d, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t FROM order_feed WHERE customer_id IS NOT NULL
), daycust AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY d, customer_id
        ORDER BY t DESC NULLS LAST, order_id ASC NULLS FIRST, first_name ASC NULLS FIRST,
                 last_name ASC NULLS FIRST, gender ASC NULLS FIRST, age ASC NULLS FIRST,
                 city ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST) AS rn
    FROM o) WHERE rn = 1
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY d DESC) AS r FROM daycust) WHERE r = 1
)
SELECT customer_id, first_name, last_name, gender, age, city, email, phone, 'orders' AS source, d AS updated_on
FROM latest
UNION ALL
SELECT customer_id, first_name, last_name, gender, age, city, email, phone, 'seed', CAST(NULL AS DATE)
FROM shoppers WHERE customer_id NOT IN (SELECT customer_id FROM latest)
