WITH repaired AS (
  SELECT * FROM prod_orders
  WHERE product_id IN (SELECT product_id FROM seed_products) AND customer_id IN (SELECT customer_id FROM seed_customers)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at NULLS LAST, sold_at, product_id, customer_id, quantity, unit_price) = 1
)
SELECT CAST(o.sold_at AS DATE) AS order_date, p.category, coalesce(nullif(lower(trim(c.channel)), ''), 'unknown') AS channel,
       count(*) AS order_count, CAST(sum(o.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(o.quantity * o.unit_price) AS DECIMAL(38,2)) AS revenue, count(DISTINCT o.customer_id) AS unique_customers
FROM repaired o JOIN seed_products p USING (product_id) JOIN seed_customers c ON c.customer_id = o.customer_id
GROUP BY ALL
