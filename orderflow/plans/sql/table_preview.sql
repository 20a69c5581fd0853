SELECT CAST(row_number() OVER (ORDER BY event_id NULLS LAST, created_at NULLS LAST, event_type NULLS LAST,
            payload NULLS LAST) AS INTEGER) AS rn,
       event_id, event_type, payload, created_at
FROM raw_order_events ORDER BY rn LIMIT 10
