WITH bought AS (
  SELECT DISTINCT customer_id, product_id FROM prod_orders
  WHERE customer_id IS NOT NULL AND product_id IN (SELECT product_id FROM seed_products)
), buyers AS (
  SELECT product_id, count(*) AS n FROM bought GROUP BY 1
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common_customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 2
), compared AS (
  SELECT p.*, common_customers / (a.n + b.n - common_customers) AS similarity
  FROM pairs p JOIN buyers a USING (product_id) JOIN buyers b ON b.product_id = p.other_product_id
)
SELECT product_id, CAST(row_number() OVER best AS INT) AS rank, other_product_id, common_customers, similarity
FROM compared
WINDOW best AS (PARTITION BY product_id ORDER BY similarity DESC, other_product_id)
QUALIFY row_number() OVER best <= 5
