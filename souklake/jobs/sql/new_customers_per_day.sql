-- Per order day: customers, first-time customers and returning customers.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn FROM order_feed) WHERE rn = 1
), clean AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t FROM first WHERE CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
), d AS (
  SELECT DISTINCT customer_id, CAST(t AS DATE) AS day FROM clean WHERE customer_id IS NOT NULL
), f AS (SELECT customer_id, min(day) AS first_day FROM d GROUP BY 1)
SELECT day AS order_day, count(*) AS customers, count(*) FILTER (WHERE day = first_day) AS new_customers,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning_customers
FROM d JOIN f USING (customer_id) GROUP BY day
