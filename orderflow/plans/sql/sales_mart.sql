SELECT CAST(o.sold_at AS DATE) AS order_date, coalesce(p.category, 'unknown') AS category,
       coalesce(nullif(lower(trim(c.channel)), ''), 'unknown') AS channel, count(*) AS order_count,
       CAST(sum(o.quantity) AS BIGINT) AS total_quantity, CAST(sum(o.quantity * o.unit_price) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT o.customer_id) AS unique_customers
FROM prod_orders o LEFT JOIN seed_products p USING (product_id) LEFT JOIN seed_customers c ON c.customer_id = o.customer_id
GROUP BY ALL
