SELECT o.order_id, o.product_id, o.customer_id,
       NOT EXISTS (SELECT 1 FROM seed_products p WHERE p.product_id = o.product_id) AS missing_product,
       NOT EXISTS (SELECT 1 FROM seed_customers c WHERE c.customer_id = o.customer_id) AS missing_customer
FROM prod_orders o
WHERE NOT EXISTS (SELECT 1 FROM seed_products p WHERE p.product_id = o.product_id)
   OR NOT EXISTS (SELECT 1 FROM seed_customers c WHERE c.customer_id = o.customer_id)
