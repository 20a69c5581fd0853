SELECT order_id, product_id, customer_id, quantity, unit_price, sold_at, ingested_at
FROM prod_orders
WHERE product_id IN (SELECT product_id FROM seed_products) AND customer_id IN (SELECT customer_id FROM seed_customers)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at NULLS LAST, sold_at, product_id, customer_id, quantity, unit_price) = 1
