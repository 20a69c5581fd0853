SELECT event_id, CAST(count(*) AS BIGINT) AS occurrences
FROM raw_order_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
