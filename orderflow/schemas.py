"""Schemas of the order-flow tables.

Ids and quantities are ``bigint``; money is ``decimal(10,2)`` and totals
``decimal(12,2)``, never double; stored wall times are UTC ``timestamp_ntz``.
The topic keeps Kafka's source schema, where ``timestamp`` is an instant.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(12, 2)
NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SEED_PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("unit_price", MONEY),
    ("stock_quantity", T.LongType()),
)

SEED_CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("city", T.StringType()),
    ("channel", T.StringType()),
)

SEED_ORDERS = _schema(
    ("id", T.LongType()),
    ("product_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("quantity", T.LongType()),
    ("unit_price", MONEY),
    ("sold_at", NTZ),
)

TOPIC_MESSAGES = _schema(
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("timestampType", T.IntegerType()),
)

RAW_EVENTS = _schema(
    ("event_id", T.StringType()),
    ("event_type", T.StringType()),
    ("payload", T.StringType()),
    ("created_at", NTZ),
)

# The raw events table as declared in the catalog.
LANDED_ORDER_EVENTS = _schema(
    ("event_id", T.StringType()),
    ("event_type", T.StringType()),
    ("payload", T.VariantType()),
    ("created_at", NTZ),
)

# Raw events as landed from the topic: the message position, the envelope as
# a variant, the arrival time and the producer's send time.
LANDED_EVENTS = _schema(
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("event_id", T.StringType()),
    ("event_type", T.StringType()),
    ("payload", T.VariantType()),
    ("created_at", NTZ),
    ("sent_at", NTZ),
)

TYPED_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("quantity", T.LongType()),
    ("unit_price", MONEY),
    ("sold_at", NTZ),
    ("ingested_at", NTZ),
)

SALES = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.LongType()),
    ("unit_price", MONEY),
    ("order_total", TOTAL),
    ("sold_at", NTZ),
    ("_ingested_at", NTZ),
)

STAGING_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.LongType()),
    ("unit_price", MONEY),
    ("order_total", TOTAL),
    ("sold_at", NTZ),
)

RUNS = _schema(
    ("task_name", T.StringType()),
    ("state", T.StringType()),
    ("scheduled_time", NTZ),
    ("completed_time", NTZ),
    ("error_message", T.StringType()),
)

CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("city", T.StringType()),
    ("channel", T.StringType()),
    ("created_at", NTZ),
    ("updated_at", NTZ),
)

INVENTORY = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("unit_price", MONEY),
    ("stock_quantity", T.LongType()),
    ("created_at", NTZ),
    ("updated_at", NTZ),
)

# Stored tables by name, as found in a data folder.
TABLES: dict[str, T.StructType] = {
    "seed_products": SEED_PRODUCTS,
    "seed_customers": SEED_CUSTOMERS,
    "seed_orders": SEED_ORDERS,
    "order_messages": TOPIC_MESSAGES,
    "raw_order_events": RAW_EVENTS,
    "prod_orders": TYPED_ORDERS,
    "order_ledger": SALES,
    "task_history": RUNS,
}
