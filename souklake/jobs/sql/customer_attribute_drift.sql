-- Per customer and field, deduplicated orders whose trimmed lower-case value
-- differs from the seed's, and the latest such value.
WITH first AS (
  SELECT * EXCLUDE (rn), CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS t FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS rn FROM order_feed) WHERE rn = 1
), j AS (
  SELECT o.customer_id, o.t, o.order_id,
         unnest(['first_name', 'last_name', 'gender', 'age', 'city', 'email', 'phone']) AS field,
         unnest([lower(trim(o.first_name)), lower(trim(o.last_name)), lower(trim(o.gender)), lower(trim(o.age)),
                 lower(trim(o.city)), lower(trim(o.email)), lower(trim(o.phone))]) AS v,
         unnest([lower(trim(s.first_name)), lower(trim(s.last_name)), lower(trim(s.gender)), lower(trim(s.age)),
                 lower(trim(s.city)), lower(trim(s.email)), lower(trim(s.phone))]) AS sv
  FROM first o JOIN shoppers s ON o.customer_id = s.customer_id
), d AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, field ORDER BY t DESC NULLS LAST, order_id DESC) AS rn,
         count(*) OVER (PARTITION BY customer_id, field) AS n
  FROM j WHERE v IS DISTINCT FROM sv
)
SELECT customer_id, field, n AS orders_differing, v AS latest_value FROM d WHERE rn = 1
