WITH runs AS (
  SELECT *, count(*) FILTER (state = 'SUCCEEDED') OVER (PARTITION BY task_name ORDER BY scheduled_time, state ROWS UNBOUNDED PRECEDING) AS successes
  FROM task_history WHERE state IN ('FAILED', 'SUCCEEDED')),
ends AS (SELECT task_name, successes - 1 AS successes, scheduled_time AS recovered_at FROM runs WHERE state = 'SUCCEEDED')
SELECT task_name, min(scheduled_time) AS started_at, any_value(recovered_at) AS recovered_at, count(*) AS failed_runs,
       first(error_message ORDER BY scheduled_time, error_message NULLS LAST) AS first_error
FROM runs LEFT JOIN ends USING (task_name, successes) WHERE state = 'FAILED'
GROUP BY task_name, successes
