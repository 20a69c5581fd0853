SELECT p.product_id, p.product_name, p.category, p.stock_quantity, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
       p.stock_quantity * 30.0::DOUBLE / s.units AS days_left
FROM seed_products p LEFT JOIN (
  SELECT product_id, sum(quantity) AS units FROM prod_orders
  WHERE quantity > 0 AND sold_at >= TIMESTAMP '2025-08-02 00:00:00' GROUP BY 1) s USING (product_id)
