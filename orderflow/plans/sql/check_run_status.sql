WITH latest AS (
  SELECT state AS task_state, scheduled_time AS last_scheduled, completed_time AS last_completed, error_message
  FROM task_history WHERE task_name = 'INGEST_ORDERS_TASK'
  ORDER BY scheduled_time DESC NULLS LAST, completed_time DESC NULLS FIRST, state NULLS LAST
  LIMIT 1)
SELECT l.task_state, l.last_scheduled, l.last_completed, l.error_message,
       CASE WHEN l.task_state IS NULL THEN 'ERROR' WHEN l.task_state = 'SUCCEEDED' THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT 1 AS one) o LEFT JOIN latest l ON true
