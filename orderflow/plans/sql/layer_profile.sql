SELECT 'Raw Events' AS table_name, CAST(count(*) AS BIGINT) AS record_count,
       min(created_at) AS earliest_record, max(created_at) AS latest_record
FROM raw_order_events
UNION ALL
SELECT 'Production Orders', count(*), min(ingested_at), max(ingested_at) FROM prod_orders
