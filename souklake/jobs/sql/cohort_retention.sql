-- Customers of each first-order-day cohort active on each later day.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn FROM order_feed) WHERE rn = 1
), clean AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t FROM first WHERE CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
), d AS (
  SELECT DISTINCT customer_id, CAST(t AS DATE) AS day FROM clean WHERE customer_id IS NOT NULL
), f AS (SELECT customer_id, min(day) AS cohort FROM d GROUP BY 1),
sz AS (SELECT cohort, count(*) AS n FROM f GROUP BY 1)
SELECT f.cohort AS cohort_day, CAST(d.day - f.cohort AS INTEGER) AS day_offset, count(*) AS active_customers,
       sz.n AS cohort_size, count(*) / sz.n AS retention
FROM d JOIN f USING (customer_id) JOIN sz ON sz.cohort = f.cohort
GROUP BY f.cohort, d.day, sz.n
