"""Dashboard jobs: headline figures, product rankings, recent and daily orders.

Each job reads the typed orders (``prod_orders``) and the catalogue seeds
from a data folder and returns a lazy DataFrame. Time-relative jobs take
``as_of`` in place of the wall clock; the default is the end of the bundled
sales period, and ``as_of=None`` means now.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators import analytics as A
from orderflow.session import ensure_utc
from orderflow.sources.tables import read_table

# Reference time of the sales views over the bundled order tables.
SALES_AS_OF = "2025-09-01 00:00:00"


def _as_of(value: str | datetime | None) -> str | datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None) if value is None else value


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "prod_orders")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows, revenue, distinct customers and products of the typed orders."""
    return A.kpis(_orders(spark, data_dir))


def kpis_extended(spark: SparkSession, data_dir: str, as_of=SALES_AS_OF, hours: float = 24) -> DataFrame:
    """Headline figures plus orders of the last ``hours`` and mean quantity."""
    return A.kpis_extended(_orders(spark, data_dir), _as_of(as_of), hours)


def kpis_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Headline figures with sketch-estimated distinct counts."""
    return A.kpis_approx(_orders(spark, data_dir), rsd)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, revenue and order rows per catalogue product with orders."""
    return A.product_sales(_orders(spark, data_dir), read_table(spark, data_dir, "seed_products"))


def top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue."""
    return A.top_products(product_sales(spark, data_dir), k, by="total_revenue")


def top_products_by_volume(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products with the largest quantity sold."""
    return A.top_products(product_sales(spark, data_dir), k, by="total_quantity")


def top_products_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` products by revenue summed in double precision."""
    return A.top_products_approx(_orders(spark, data_dir),
                                 read_table(spark, data_dir, "seed_products"), k)


def orders_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders with their catalogue product; unknown products drop out."""
    return A.orders_with_products(_orders(spark, data_dir),
                                  read_table(spark, data_dir, "seed_products"))


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders with customer name, product name and line total."""
    return A.orders_enriched(_orders(spark, data_dir),
                             read_table(spark, data_dir, "seed_customers"),
                             read_table(spark, data_dir, "seed_products"))


def recent_orders(spark: SparkSession, data_dir: str, as_of=SALES_AS_OF,
                  hours: float = 24, limit: int = 20) -> DataFrame:
    """Newest ``limit`` enriched orders sold within ``hours`` of ``as_of``."""
    return A.recent_orders(_orders(spark, data_dir),
                           read_table(spark, data_dir, "seed_customers"),
                           read_table(spark, data_dir, "seed_products"),
                           _as_of(as_of), hours, limit)


def daily_orders(spark: SparkSession, data_dir: str, as_of=SALES_AS_OF, days: int = 7) -> DataFrame:
    """Orders and revenue per date over the last ``days`` days before ``as_of``."""
    return A.daily_orders(_orders(spark, data_dir), _as_of(as_of), days)


def daily_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue for every date with orders."""
    return A.daily_orders(_orders(spark, data_dir))


def latest_orders(spark: SparkSession, data_dir: str, limit: int | None = 10) -> DataFrame:
    """Typed orders newest first, the first ``limit`` rows."""
    return A.latest_orders(_orders(spark, data_dir), limit)


def table_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` raw events by event id, landing time, type and payload."""
    ensure_utc(spark)
    raw = read_table(spark, data_dir, "raw_order_events")
    if not isinstance(raw.schema["payload"].dataType, T.StringType):
        raw = raw.withColumn("payload", F.to_json("payload"))
    return A.table_preview(raw, ["event_id", "created_at", "event_type", "payload"], n)


# Tables of the order flow, in listing order.
FLOW_TABLES = ("raw_order_events", "prod_orders", "seed_customers", "seed_products",
               "seed_orders", "order_ledger", "order_messages", "task_history")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every table of the order flow."""
    ensure_utc(spark)
    return A.table_counts({name: read_table(spark, data_dir, name) for name in FLOW_TABLES})
