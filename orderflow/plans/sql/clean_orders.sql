WITH numbered AS (SELECT *, row_number() OVER () AS pos FROM seed_orders),
last AS (
  SELECT * FROM numbered WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1)
SELECT id AS order_id, customer_id, product_id, quantity, unit_price,
       TRY_CAST(quantity * unit_price AS DECIMAL(12,2)) AS order_total, sold_at
FROM last WHERE quantity > 0
