SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS total_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
       CAST(count(*) FILTER (WHERE sold_at >= TIMESTAMP '2025-09-01 00:00:00' - INTERVAL 24 HOUR) AS BIGINT) AS orders_24h,
       CAST(avg(quantity) AS DOUBLE) AS avg_quantity
FROM prod_orders
