SELECT state AS task_state, scheduled_time AS last_scheduled, completed_time AS last_completed, error_message
FROM task_history WHERE task_name = 'INGEST_ORDERS_TASK'
ORDER BY scheduled_time DESC NULLS LAST, completed_time DESC NULLS FIRST, state NULLS LAST
LIMIT 1
