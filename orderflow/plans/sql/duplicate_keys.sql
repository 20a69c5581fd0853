SELECT order_id, CAST(count(*) AS BIGINT) AS occurrences
FROM prod_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
