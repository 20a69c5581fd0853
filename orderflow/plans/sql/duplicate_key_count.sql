SELECT 'raw_order_events' AS table_name, 'event_id' AS key_column,
       CAST((SELECT count(*) FROM (SELECT event_id FROM raw_order_events WHERE event_id IS NOT NULL
              GROUP BY event_id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys
UNION ALL
SELECT 'prod_orders', 'order_id',
       (SELECT count(*) FROM (SELECT order_id FROM prod_orders WHERE order_id IS NOT NULL
              GROUP BY order_id HAVING count(*) > 1))
