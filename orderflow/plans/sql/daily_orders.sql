SELECT CAST(sold_at AS DATE) AS order_date, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS daily_revenue
FROM prod_orders
WHERE sold_at >= CAST(DATE '2025-09-01' - INTERVAL 7 DAY AS TIMESTAMP)
GROUP BY 1 ORDER BY 1
