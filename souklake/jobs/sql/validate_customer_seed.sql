-- Seed rows passing every rule, typed and trimmed.
SELECT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name, gender,
       CAST(trim(age) AS INTEGER) AS age, trim(city) AS city, lower(trim(email)) AS email,
       replace(phone, ' ', '') AS phone
FROM shoppers
WHERE regexp_full_match(customer_id, 'CUST-[0-9]+')
  AND regexp_full_match(trim(age), '[+-]?[0-9]+')
  AND CAST(trim(age) AS INTEGER) BETWEEN 18 AND 70
  AND city IS NOT NULL AND NOT regexp_full_match(city, '\s*')
  AND regexp_full_match(replace(phone, ' ', ''), '\+216[0-9]{8}')
