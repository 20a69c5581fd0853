SELECT CAST(count(*) AS BIGINT) AS events_last_hour,
       CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'WARN' END AS status
FROM raw_order_events
WHERE created_at >= TIMESTAMP '2025-09-15 00:00:00' - INTERVAL 1 HOUR
