"""Dimension loads against their column rules."""

from decimal import Decimal

from pyspark.sql import functions as F

from orderflow.operators import conform as C
from orderflow.plans import loading
from orderflow.schemas import SEED_CUSTOMERS, SEED_PRODUCTS


def test_customer_rules(spark, scratch):
    rows = [
        (1, "Åsa Öberg", "asa@example.com", " Store", "ONLINE"),     # kept exactly, accents fine
        (2, None, "x@example.com", None, None),                       # no name
        (3, "é" * 255, "y@example.com", "c" * 255, "s" * 50),         # at the limits
        (4, "é" * 256, "z@example.com", None, None),                  # name too long
        (5, "Bo", None, None, "c" * 51),                              # no email, channel too long
    ]
    seed = spark.createDataFrame(rows, SEED_CUSTOMERS)
    conformed = C.conform(seed, loading.CUSTOMER_RULES, F.lit("2025-01-01").cast("timestamp_ntz"))
    loaded = {r["customer_id"]: r for r in C.loadable(conformed).collect()}
    rejected = {r["customer_id"]: r["failed_rules"] for r in C.rejected(conformed).collect()}
    assert set(loaded) == {1, 3} and loaded[1]["city"] == " Store" and loaded[1]["channel"] == "ONLINE"
    assert rejected == {2: ["name:not_null"], 4: ["name:max_length_255"],
                        5: ["channel:max_length_50", "email:not_null"]}
    assert len(loaded) + len(rejected) == len(rows)


def test_inventory_defaults_and_rules(spark, scratch):
    rows = [(1000, "Lamp", "Home & Kitchen", Decimal("9.99"), None),
            (1001, "Mug", "x" * 101, Decimal("1.00"), 3),
            (1002, "Pen", "Grocery", None, 1)]
    seed = spark.createDataFrame(rows, SEED_PRODUCTS)
    conformed = C.conform(seed, loading.INVENTORY_RULES)
    loaded = {r["product_id"]: r for r in C.loadable(conformed).collect()}
    assert set(loaded) == {1000} and loaded[1000]["stock_quantity"] == 0
    assert {r["product_id"]: r["failed_rules"] for r in C.rejected(conformed).collect()} == {
        1001: ["category:max_length_100"], 1002: ["unit_price:not_null"]}


def test_load_job_writes_table_and_rejects(spark, sf001, scratch):
    cols = ["customer_id", "name", "email", "city", "channel"]
    first = loading.load_customers(spark, sf001, root=scratch).select(cols).collect()
    rejects = spark.read.parquet(f"{scratch}/rejects/customers").count()
    seed = spark.read.parquet(f"{sf001}/seed_customers.parquet")
    assert len(first) + rejects == seed.count()
    again = loading.load_customers(spark, sf001, root=scratch).select(cols).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)


def test_loads_match_the_rules_applied_in_duckdb(spark, sf001, scratch):
    from tests.compare import duck, duck_rows, spark_rows
    con = duck(sf001)
    customers = loading.load_customers(spark, sf001, root=f"{scratch}/c").drop("created_at", "updated_at")
    assert spark_rows(customers) == duck_rows(con, """
        SELECT customer_id, name, email, city, channel FROM seed_customers
        WHERE name IS NOT NULL AND email IS NOT NULL AND length(name) <= 255 AND length(email) <= 255
          AND (city IS NULL OR length(city) <= 255) AND (channel IS NULL OR length(channel) <= 50)""")
    inventory = loading.load_inventory(spark, sf001, root=f"{scratch}/i").drop("created_at", "updated_at")
    assert spark_rows(inventory) == duck_rows(con, """
        SELECT product_id, product_name, category, unit_price, coalesce(stock_quantity, 0) FROM seed_products
        WHERE product_name IS NOT NULL AND unit_price IS NOT NULL AND length(product_name) <= 255
          AND (category IS NULL OR length(category) <= 100)""")


def test_batch_upsert_matches_a_brute_force_merge(spark, sf001, scratch):
    from tests.compare import duck, duck_rows, spark_rows
    con = duck(sf001)
    cols = ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_total", "sold_at"]
    merged = loading.batch_upsert(spark, sf001, root=scratch).select(cols)
    expected = duck_rows(con, """
        WITH numbered AS (SELECT *, row_number() OVER () AS pos FROM seed_orders),
        src AS (
          SELECT id AS order_id, customer_id, product_id, quantity, unit_price,
                 TRY_CAST(quantity * unit_price AS DECIMAL(12,2)) AS order_total, sold_at
          FROM numbered WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1)
        SELECT s.order_id, s.customer_id, s.product_id, s.quantity, s.unit_price, s.order_total, s.sold_at
        FROM order_ledger t JOIN src s ON t.order_id = s.order_id
        UNION ALL
        SELECT t.order_id, t.customer_id, t.product_id, t.quantity, t.unit_price, t.order_total, t.sold_at
        FROM order_ledger t WHERE t.order_id IS NULL OR t.order_id NOT IN (SELECT order_id FROM src)
        UNION ALL
        SELECT * FROM src WHERE order_id NOT IN (SELECT order_id FROM order_ledger WHERE order_id IS NOT NULL)""")
    assert spark_rows(merged) == expected


def test_flat_payload_recovery_matches_a_brute_force_version(spark, sf001, scratch):
    from orderflow.plans import promotion
    from tests.compare import duck, duck_rows, spark_rows
    con = duck(sf001)
    cols = ["order_id", "product_id", "customer_id", "quantity", "unit_price", "sold_at"]
    out = promotion.promote_flat_payloads(spark, sf001, root=scratch, buckets=4).select(cols)

    def as_long(path):
        return (f"CASE WHEN json_type(json_extract(payload, '{path}')) NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') "
                f"THEN TRY_CAST(TRY_CAST(json_extract_string(payload, '{path}') AS DECIMAL(38,0)) AS BIGINT) END")

    expected = duck_rows(con, f"""
        WITH flat AS (
          SELECT * FROM raw_order_events
          WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' AND json_extract(payload, '$.order') IS NULL),
        typed AS (
          SELECT event_id, created_at,
                 {as_long('$.id')} AS order_id, {as_long('$.product_id')} AS product_id,
                 {as_long('$.customer_id')} AS customer_id, {as_long('$.quantity')} AS quantity,
                 CASE WHEN json_type(json_extract(payload, '$.unit_price')) NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
                      THEN TRY_CAST(json_extract_string(payload, '$.unit_price') AS DECIMAL(10,2)) END AS unit_price,
                 CASE WHEN json_type(json_extract(payload, '$.sold_at')) = 'VARCHAR'
                      THEN CAST(TRY_CAST(json_extract_string(payload, '$.sold_at') AS TIMESTAMPTZ) AS TIMESTAMP) END AS sold_at
          FROM flat),
        accepted AS (
          SELECT * FROM typed
          WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
            AND quantity IS NOT NULL AND unit_price IS NOT NULL AND sold_at IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at NULLS LAST, event_id) = 1)
        SELECT order_id, product_id, customer_id, quantity, unit_price, sold_at FROM prod_orders
        UNION ALL
        SELECT order_id, product_id, customer_id, quantity, unit_price, sold_at FROM accepted
        WHERE order_id NOT IN (SELECT order_id FROM prod_orders WHERE order_id IS NOT NULL)""")
    assert spark_rows(out) == expected


def test_topic_backfill_matches_a_brute_force_version(spark, sf001, scratch):
    from orderflow.plans import promotion
    from tests.compare import duck, duck_rows, spark_rows
    con = duck(sf001)
    cols = ["order_id", "product_id", "customer_id", "quantity", "unit_price", "sold_at"]
    out = promotion.topic_to_orders(spark, sf001, root=scratch, buckets=4).select(cols)

    def as_long(path):
        return (f"CASE WHEN json_type(json_extract(txt, '{path}')) NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') "
                f"THEN TRY_CAST(TRY_CAST(json_extract_string(txt, '{path}') AS DECIMAL(38,0)) AS BIGINT) END")

    expected = duck_rows(con, f"""
        WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_messages),
        t AS (SELECT *, try(decode(value)) AS txt FROM m),
        ok AS (
          SELECT * FROM t
          WHERE txt IS NOT NULL AND json_valid(txt)
            AND NOT regexp_matches(txt, '(^|[:,\\[]\\s*)-?(NaN|Infinity)\\s*([,}}\\]]|$)')
            AND json_type(txt::JSON) = 'OBJECT'),
        typed AS (
          SELECT "timestamp" AS sent, "partition" AS part, "offset" AS off,
                 {as_long('$.order.id')} AS order_id, {as_long('$.order.product_id')} AS product_id,
                 {as_long('$.order.customer_id')} AS customer_id, {as_long('$.order.quantity')} AS quantity,
                 CASE WHEN json_type(json_extract(txt, '$.order.unit_price')) NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
                      THEN TRY_CAST(json_extract_string(txt, '$.order.unit_price') AS DECIMAL(10,2)) END AS unit_price,
                 CASE WHEN json_type(json_extract(txt, '$.order.sold_at')) = 'VARCHAR'
                      THEN CAST(TRY_CAST(json_extract_string(txt, '$.order.sold_at') AS TIMESTAMPTZ) AS TIMESTAMP) END AS sold_at
          FROM ok),
        accepted AS (
          SELECT * FROM typed
          WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
            AND quantity IS NOT NULL AND unit_price IS NOT NULL AND sold_at IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent, part, off) = 1)
        SELECT order_id, product_id, customer_id, quantity, unit_price, sold_at FROM prod_orders
        UNION ALL
        SELECT order_id, product_id, customer_id, quantity, unit_price, sold_at FROM accepted
        WHERE order_id NOT IN (SELECT order_id FROM prod_orders WHERE order_id IS NOT NULL)""")
    assert spark_rows(out) == expected
