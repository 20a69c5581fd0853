SELECT task_name,
       CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE state = 'SUCCEEDED') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE state = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE state = 'SKIPPED') AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE state = 'CANCELLED') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE state = 'EXECUTING') AS BIGINT) AS executing,
       max(scheduled_time) AS last_scheduled,
       CAST(sum(epoch_us(completed_time) - epoch_us(scheduled_time)) AS DOUBLE)
         / CAST(count(completed_time) AS DOUBLE) / 1e6 AS avg_duration_seconds,
       CAST(max(epoch_us(completed_time) - epoch_us(scheduled_time)) AS DOUBLE) / 1e6 AS max_duration_seconds
FROM task_history
GROUP BY task_name
