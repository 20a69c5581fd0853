SELECT (SELECT CAST(count(*) AS BIGINT) FROM raw_order_events) AS raw_events,
       CAST(count(*) AS BIGINT) AS prod_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS total_revenue
FROM prod_orders
