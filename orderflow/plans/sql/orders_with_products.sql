SELECT o.order_id, o.product_id, o.customer_id, o.quantity, o.unit_price, o.sold_at, o.ingested_at,
       p.product_name, p.category, p.stock_quantity
FROM prod_orders o JOIN seed_products p ON o.product_id = p.product_id
