SELECT CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_id,
       CAST(count(*) FILTER (WHERE unit_price < 0) AS BIGINT) AS negative_unit_price,
       CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS non_positive_quantity,
       CAST(count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE unit_price < 0)
            + count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS total_issues
FROM prod_orders
