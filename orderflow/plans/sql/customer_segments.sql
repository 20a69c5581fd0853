WITH bought AS (
  SELECT customer_id, max(sold_at) AS last_order, count(*) AS order_count, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
  FROM prod_orders WHERE customer_id IN (SELECT customer_id FROM seed_customers) GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM bought
