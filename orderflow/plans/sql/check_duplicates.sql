WITH c AS (
  SELECT CAST((SELECT count(*) FROM (SELECT event_id FROM raw_order_events WHERE event_id IS NOT NULL
               GROUP BY event_id HAVING count(*) > 1)) AS BIGINT) AS raw_duplicates,
         CAST((SELECT count(*) FROM (SELECT order_id FROM prod_orders WHERE order_id IS NOT NULL
               GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS prod_duplicates)
SELECT raw_duplicates, prod_duplicates,
       CASE WHEN raw_duplicates = 0 AND prod_duplicates = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
