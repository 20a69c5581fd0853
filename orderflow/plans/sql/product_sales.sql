SELECT p.product_id, p.product_name, p.category,
       CAST(sum(o.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(o.quantity * o.unit_price) AS DECIMAL(38,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS order_count
FROM prod_orders o JOIN seed_products p ON o.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category
