"""Setting up the layers, finding lost orders, and keeping the typed orders table in shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import tracing
from orderflow.session import ensure_utc, new_run_dir
from orderflow.sources import catalog
from orderflow.sources.orders_table import compact_orders_table, create_orders_table, read_orders, repair_orders_table
from orderflow.sources.tables import read_table, table_path, with_file_position


def layer_setup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the raw, staging and prod tables where absent and list them with their columns and row counts.

    The stored raw events and typed orders enter the catalog as they are. The
    databases are called after the run folder, so other runs have their own;
    ``sources.catalog`` sets up plain ``raw``, ``staging`` and ``prod``.
    """
    ensure_utc(spark)
    root = root or new_run_dir(spark, "layer_setup")
    prefix = root.rstrip("/").rpartition("/")[2].replace("-", "_") + "_"
    catalog.adopt_table(spark, root, "raw", "orders_events", table_path(data_dir, "raw_order_events"), prefix)
    catalog.adopt_table(spark, root, "prod", "orders", table_path(data_dir, "prod_orders"), prefix)
    catalog.create_layers(spark, root, prefix)
    return catalog.list_layers(spark, prefix)


def trace_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each order got to between export and production, and which of its values changed."""
    ensure_utc(spark)
    exports, messages, raw, orders = (read_table(spark, data_dir, name) for name in
                                      ("seed_orders", "order_messages", "raw_order_events", "prod_orders"))
    return tracing.trace_orders(with_file_position(exports), messages, raw, orders)


def repair_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The typed orders table without rows that break its keys; those are kept aside with the reason."""
    ensure_utc(spark)
    root = root or new_run_dir(spark, "repair_orders")
    target = f"{root}/prod/orders"
    create_orders_table(spark, target, read_table(spark, data_dir, "prod_orders"))
    repair_orders_table(spark, target, read_table(spark, data_dir, "seed_products"), read_table(spark, data_dir, "seed_customers"),
                        f"{root}/removed/orders")
    return read_orders(spark, target)


def compact_orders(spark: SparkSession, target: str) -> DataFrame:
    """The typed orders table at ``target`` after packing its small files."""
    ensure_utc(spark)
    compact_orders_table(spark, target)
    return read_orders(spark, target)
