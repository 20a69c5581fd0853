WITH f AS (
  SELECT event_id, payload,
         json_extract(payload, '$.order.id') AS j_order_id,
         json_extract(payload, '$.order.product_id') AS j_product_id,
         json_extract(payload, '$.order.customer_id') AS j_customer_id,
         json_extract(payload, '$.order.quantity') AS j_quantity,
         json_extract(payload, '$.order.unit_price') AS j_unit_price,
         json_extract(payload, '$.order.sold_at') AS j_sold_at
  FROM raw_order_events),
c AS (
  SELECT event_id,
    CASE WHEN j_order_id IS NULL OR json_type(j_order_id) = 'NULL' THEN 'order_id:missing'
         WHEN json_type(j_order_id) IN ('OBJECT', 'ARRAY', 'BOOLEAN')
           OR TRY_CAST(TRY_CAST(json_extract_string(payload, '$.order.id') AS DECIMAL(38,0)) AS BIGINT) IS NULL
         THEN 'order_id:invalid' END AS r1,
    CASE WHEN j_product_id IS NULL OR json_type(j_product_id) = 'NULL' THEN 'product_id:missing'
         WHEN json_type(j_product_id) IN ('OBJECT', 'ARRAY', 'BOOLEAN')
           OR TRY_CAST(TRY_CAST(json_extract_string(payload, '$.order.product_id') AS DECIMAL(38,0)) AS BIGINT) IS NULL
         THEN 'product_id:invalid' END AS r2,
    CASE WHEN j_customer_id IS NULL OR json_type(j_customer_id) = 'NULL' THEN 'customer_id:missing'
         WHEN json_type(j_customer_id) IN ('OBJECT', 'ARRAY', 'BOOLEAN')
           OR TRY_CAST(TRY_CAST(json_extract_string(payload, '$.order.customer_id') AS DECIMAL(38,0)) AS BIGINT) IS NULL
         THEN 'customer_id:invalid' END AS r3,
    CASE WHEN j_quantity IS NULL OR json_type(j_quantity) = 'NULL' THEN 'quantity:missing'
         WHEN json_type(j_quantity) IN ('OBJECT', 'ARRAY', 'BOOLEAN')
           OR TRY_CAST(TRY_CAST(json_extract_string(payload, '$.order.quantity') AS DECIMAL(38,0)) AS BIGINT) IS NULL
         THEN 'quantity:invalid' END AS r4,
    CASE WHEN j_unit_price IS NULL OR json_type(j_unit_price) = 'NULL' THEN 'unit_price:missing'
         WHEN json_type(j_unit_price) IN ('OBJECT', 'ARRAY', 'BOOLEAN')
           OR TRY_CAST(json_extract_string(payload, '$.order.unit_price') AS DECIMAL(10,2)) IS NULL
         THEN 'unit_price:invalid' END AS r5,
    CASE WHEN j_sold_at IS NULL OR json_type(j_sold_at) = 'NULL' THEN 'sold_at:missing'
         WHEN json_type(j_sold_at) <> 'VARCHAR'
           OR TRY_CAST(json_extract_string(payload, '$.order.sold_at') AS TIMESTAMPTZ) IS NULL
         THEN 'sold_at:invalid' END AS r6
  FROM f)
SELECT event_id, CAST(list_sort(list_filter([r1, r2, r3, r4, r5, r6], lambda x: x IS NOT NULL)) AS VARCHAR[]) AS reasons
FROM c
WHERE coalesce(r1, r2, r3, r4, r5, r6) IS NOT NULL
