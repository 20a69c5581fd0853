SELECT id, product_id, customer_id, quantity, unit_price, sold_at FROM seed_orders
