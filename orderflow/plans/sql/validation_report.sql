WITH counts AS (
  SELECT CASE WHEN (SELECT count(*) FROM raw_order_events) >= (SELECT count(*) FROM prod_orders)
              THEN 'PASS' ELSE 'FAIL' END AS status),
dups AS (
  SELECT CASE WHEN (SELECT count(*) FROM (SELECT event_id FROM raw_order_events WHERE event_id IS NOT NULL
                     GROUP BY event_id HAVING count(*) > 1)) = 0
               AND (SELECT count(*) FROM (SELECT order_id FROM prod_orders WHERE order_id IS NOT NULL
                     GROUP BY order_id HAVING count(*) > 1)) = 0
              THEN 'PASS' ELSE 'FAIL' END AS status),
fields AS (
  SELECT json_extract(payload, '$.order.id') AS oid,
         json_extract(payload, '$.order.product_id') AS pid,
         TRY_CAST(json_extract_string(payload, '$.order.unit_price') AS DECIMAL(10,2)) AS price
  FROM raw_order_events),
quality AS (
  SELECT CASE WHEN count(*) FILTER (WHERE oid IS NULL OR json_type(oid) = 'NULL')
                 + count(*) FILTER (WHERE pid IS NULL OR json_type(pid) = 'NULL')
                 + count(*) FILTER (WHERE price < 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
  FROM fields),
activity AS (
  SELECT CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'WARN' END AS status
  FROM raw_order_events WHERE created_at >= TIMESTAMP '2025-09-15 00:00:00' - INTERVAL 1 HOUR),
latest AS (
  SELECT state FROM task_history WHERE task_name = 'INGEST_ORDERS_TASK'
  ORDER BY scheduled_time DESC NULLS LAST, completed_time DESC NULLS FIRST, state NULLS LAST LIMIT 1),
task AS (
  SELECT CASE WHEN l.state IS NULL THEN 'ERROR' WHEN l.state = 'SUCCEEDED' THEN 'PASS' ELSE 'FAIL' END AS status
  FROM (SELECT 1 AS one) o LEFT JOIN latest l ON true),
checks AS (
  SELECT 'raw_vs_prod_counts' AS check_name, status FROM counts
  UNION ALL SELECT 'duplicates', status FROM dups
  UNION ALL SELECT 'data_quality', status FROM quality
  UNION ALL SELECT 'recent_activity', status FROM activity
  UNION ALL SELECT 'task_status', status FROM task)
SELECT check_name, status FROM checks
UNION ALL
SELECT 'overall', CASE WHEN count(*) FILTER (WHERE status IN ('FAIL', 'ERROR')) > 0 THEN 'FAIL' ELSE 'PASS' END
FROM checks
