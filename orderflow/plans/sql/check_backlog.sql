WITH c AS (SELECT (SELECT CAST(count(*) AS BIGINT) FROM raw_order_events) AS raw_count,
                  (SELECT CAST(count(*) AS BIGINT) FROM prod_orders) AS prod_count)
SELECT raw_count, prod_count,
       CASE WHEN raw_count > prod_count OR (raw_count = 0 AND prod_count > 0) THEN 'WARN' ELSE 'PASS' END AS status
FROM c
