WITH f AS (
  SELECT json_extract(payload, '$.order.id') AS oid,
         json_extract(payload, '$.order.product_id') AS pid,
         TRY_CAST(json_extract_string(payload, '$.order.unit_price') AS DECIMAL(10,2)) AS price
  FROM raw_order_events),
c AS (
  SELECT CAST(count(*) FILTER (WHERE oid IS NULL OR json_type(oid) = 'NULL') AS BIGINT) AS null_order_id,
         CAST(count(*) FILTER (WHERE pid IS NULL OR json_type(pid) = 'NULL') AS BIGINT) AS null_product_id,
         CAST(count(*) FILTER (WHERE price < 0) AS BIGINT) AS negative_unit_price
  FROM f)
SELECT null_order_id, null_product_id, negative_unit_price,
       null_order_id + null_product_id + negative_unit_price AS total_issues,
       CASE WHEN null_order_id + null_product_id + negative_unit_price = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
