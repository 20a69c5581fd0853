SELECT 'raw_order_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_order_events
UNION ALL SELECT 'prod_orders', count(*) FROM prod_orders
UNION ALL SELECT 'seed_customers', count(*) FROM seed_customers
UNION ALL SELECT 'seed_products', count(*) FROM seed_products
UNION ALL SELECT 'seed_orders', count(*) FROM seed_orders
UNION ALL SELECT 'order_ledger', count(*) FROM order_ledger
UNION ALL SELECT 'order_messages', count(*) FROM order_messages
UNION ALL SELECT 'task_history', count(*) FROM task_history
