SELECT o.order_id, o.customer_id, c.name AS customer_name, o.product_id, p.product_name,
       o.quantity, o.unit_price, o.sold_at,
       CAST(o.quantity * o.unit_price AS DECIMAL(31,2)) AS total_amount
FROM prod_orders o
JOIN seed_customers c ON o.customer_id = c.customer_id
JOIN seed_products p ON o.product_id = p.product_id
