SELECT date_trunc('minute', ingested_at) AS minute_start, CAST(count(*) AS BIGINT) AS orders
FROM prod_orders
WHERE ingested_at IS NOT NULL
GROUP BY 1
