WITH c AS (SELECT (SELECT CAST(count(*) AS BIGINT) FROM raw_order_events) AS raw_count,
                  (SELECT CAST(count(*) AS BIGINT) FROM prod_orders) AS prod_count)
SELECT raw_count, prod_count, raw_count - prod_count AS difference,
       CASE WHEN raw_count >= prod_count THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
