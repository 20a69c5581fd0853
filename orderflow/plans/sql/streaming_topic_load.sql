SELECT topic, "partition", CAST(date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour_start,
       count(*) AS messages, CAST(sum(coalesce(octet_length("value"), 0)) AS BIGINT) AS value_bytes, max("offset") AS last_offset
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", "value" FROM order_messages)
GROUP BY ALL
