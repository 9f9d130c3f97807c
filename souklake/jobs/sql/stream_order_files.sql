-- Records of every valid raw order object, as picked up by the object stream.
WITH lines AS (
  SELECT object_key, unnest(string_split(replace(body, chr(13), ''), chr(10))) AS line
  FROM order_files
), bad AS (
  SELECT DISTINCT object_key FROM lines
  WHERE trim(line) <> ''
    AND NOT coalesce(json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.data') = 'ARRAY', false)
), valid AS (
  SELECT object_key FROM order_files WHERE object_key NOT IN (SELECT object_key FROM bad)
), recs AS (
  SELECT l.object_key,
         unnest(from_json(l.line, '{"data": [{"order_id": "VARCHAR", "products": ["VARCHAR"], "customer_id": "VARCHAR", "first_name": "VARCHAR", "last_name": "VARCHAR", "gender": "VARCHAR", "age": "VARCHAR", "city": "VARCHAR", "email": "VARCHAR", "phone": "VARCHAR", "order_date": "VARCHAR"}]}').data) AS r
  FROM lines l JOIN valid v ON l.object_key = v.object_key
  WHERE trim(l.line) <> ''
)
SELECT r.order_id, r.products, r.customer_id, r.first_name, r.last_name, r.gender, r.age, r.city,
       r.email, r.phone, r.order_date, object_key,
       make_date(CAST(regexp_extract(object_key, 'year=(\d+)', 1) AS INTEGER),
                 CAST(regexp_extract(object_key, 'month=(\d+)', 1) AS INTEGER),
                 CAST(regexp_extract(object_key, 'day=(\d+)', 1) AS INTEGER)) AS landed_on,
       CAST(regexp_extract(object_key, 'hour=(\d+)', 1) AS INTEGER) AS hour
FROM recs
