SELECT CAST(row_number() OVER (ORDER BY sold_at DESC NULLS LAST, order_id NULLS LAST, product_id NULLS LAST,
            customer_id NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST, ingested_at NULLS LAST) AS INTEGER) AS rn,
       order_id, product_id, customer_id, quantity, unit_price, sold_at, ingested_at
FROM prod_orders ORDER BY rn LIMIT 10
