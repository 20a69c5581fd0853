SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS total_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products
FROM prod_orders
