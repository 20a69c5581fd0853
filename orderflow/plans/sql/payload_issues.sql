WITH f AS (
  SELECT json_extract(payload, '$.order.id') AS oid,
         json_extract(payload, '$.order.product_id') AS pid,
         TRY_CAST(json_extract_string(payload, '$.order.unit_price') AS DECIMAL(10,2)) AS price
  FROM raw_order_events)
SELECT 'NULL order_id' AS issue_type,
       CAST(count(*) FILTER (WHERE oid IS NULL OR json_type(oid) = 'NULL') AS BIGINT) AS issue_count FROM f
UNION ALL
SELECT 'NULL product_id', count(*) FILTER (WHERE pid IS NULL OR json_type(pid) = 'NULL') FROM f
UNION ALL
SELECT 'Negative unit_price', count(*) FILTER (WHERE price < 0) FROM f
