WITH r AS (
  SELECT CASE WHEN json_extract(payload, '$.order') IS NULL
              THEN CASE WHEN json_type(json_extract(payload, '$.id')) NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
                        THEN TRY_CAST(TRY_CAST(json_extract_string(payload, '$.id') AS DECIMAL(38,0)) AS BIGINT) END
              ELSE CASE WHEN json_type(json_extract(payload, '$.order.id')) NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
                        THEN TRY_CAST(TRY_CAST(json_extract_string(payload, '$.order.id') AS DECIMAL(38,0)) AS BIGINT) END
         END AS order_id,
         created_at
  FROM raw_order_events),
f AS (SELECT order_id, min(created_at) AS first_landed FROM r WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT date_trunc('minute', p.ingested_at) AS minute_start, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(epoch_us(p.ingested_at) - epoch_us(f.first_landed)) AS DOUBLE)
         / CAST(count(f.first_landed) AS DOUBLE) / 1e6 AS avg_delay_seconds
FROM prod_orders p LEFT JOIN f ON p.order_id = f.order_id
WHERE p.ingested_at IS NOT NULL
GROUP BY 1
