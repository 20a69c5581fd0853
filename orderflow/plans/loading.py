"""Batch loads: dimensions from their seeds, cleaned exports, the sales upsert.

Jobs write their tables under a run folder (a fresh folder under the work
root unless ``root`` is given) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators import conform as C
from orderflow.operators.merge import latest_per_key, upsert
from orderflow.schemas import CUSTOMERS, INVENTORY, SALES, SEED_ORDERS, STAGING_ORDERS
from orderflow.session import ensure_utc, new_run_dir
from orderflow.sources import layers as L
from orderflow.sources.csv import csv_export, csv_scan
from orderflow.sources.tables import read_table, with_file_position

CUSTOMER_RULES = C.TableRules(
    schema=CUSTOMERS, required=("name", "email"), max_length=C.CUSTOMER_RULES_LIMITS,
    load_time_columns=("created_at", "updated_at"))
INVENTORY_RULES = C.TableRules(
    schema=INVENTORY, required=("product_name", "unit_price"), max_length=C.INVENTORY_RULES_LIMITS,
    defaults={"stock_quantity": 0}, load_time_columns=("created_at", "updated_at"))


def load_dimension(spark: SparkSession, seed: DataFrame, rules: C.TableRules,
                   table_path: str, rejects_path: str) -> DataFrame:
    """Conform ``seed`` to ``rules``, overwrite the dimension table with the
    rows that pass and the rejects table with the others (and their failed
    rules); returns the loaded table."""
    ensure_utc(spark)
    conformed = C.conform(seed, rules).cache()
    try:
        C.loadable(conformed).write.mode("overwrite").parquet(table_path)
        C.rejected(conformed).write.mode("overwrite").parquet(rejects_path)
    finally:
        conformed.unpersist()
    return spark.read.schema(rules.schema).parquet(table_path)


def load_customers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the customer seed into ``prod/customers`` enforcing its rules."""
    ensure_utc(spark)
    root = root or new_run_dir(spark, "load_customers")
    seed = read_table(spark, data_dir, "seed_customers")
    return load_dimension(spark, seed, CUSTOMER_RULES, f"{root}/prod/customers",
                          f"{root}/rejects/customers")


def load_inventory(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the product seed into ``prod/inventory`` enforcing its rules."""
    ensure_utc(spark)
    root = root or new_run_dir(spark, "load_inventory")
    seed = read_table(spark, data_dir, "seed_products")
    return load_dimension(spark, seed, INVENTORY_RULES, f"{root}/prod/inventory",
                          f"{root}/rejects/inventory")


def orders_csv_round_trip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the seed orders as headed CSV, in the table's order, and read them back with their types."""
    ensure_utc(spark)
    path = f"{root or new_run_dir(spark, 'orders_csv')}/export/orders"
    csv_export(with_file_position(read_table(spark, data_dir, "seed_orders")), path, order=["_file", "_row"])
    return csv_scan(spark, path, SEED_ORDERS)


def order_total() -> Column:
    """``quantity * unit_price`` as ``decimal(12,2)``; NULL when either is NULL."""
    return (F.col("quantity") * F.col("unit_price")).try_cast("decimal(12,2)")


def last_export_rows(seed_orders: DataFrame) -> DataFrame:
    """One row per exported id: the one appearing last in the files (a
    re-export supersedes earlier rows). Rows without an id are dropped."""
    positioned = with_file_position(seed_orders)
    return latest_per_key(positioned, "id", ["_file", "_row"])


def staged_orders(seed_orders: DataFrame) -> DataFrame:
    """Exported orders in the staging shape: ``order_id`` and a total per row."""
    rows = last_export_rows(seed_orders).withColumnRenamed("id", "order_id")
    return rows.select(*[order_total().alias(c) if c == "order_total" else F.col(c)
                         for c in STAGING_ORDERS.fieldNames()])


def clean_orders_frame(seed_orders: DataFrame) -> DataFrame:
    """One typed row per order id with its total, positive quantities only.

    The quantity rule applies after choosing the last row of an id, so an id
    whose last row has no positive quantity disappears entirely.
    """
    return staged_orders(seed_orders).filter(F.col("quantity") > 0)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned exported orders: deduplicated, typed, with totals, quantity > 0."""
    ensure_utc(spark)
    return clean_orders_frame(read_table(spark, data_dir, "seed_orders"))


def upsert_sales(spark: SparkSession, staging: DataFrame, target_path: str,
                 load_time: Column | None = None, buckets: int = L.DEFAULT_BUCKETS) -> None:
    """Upsert staged orders into the sales table at ``target_path``.

    Matched rows take every staged column, NULLs included, and keep their
    ``_ingested_at``; new ids are inserted with ``load_time``. Only buckets
    holding staged ids are rewritten; the table is created with the sales
    schema and ``buckets`` when absent. Running the same staging twice leaves the same rows.
    """
    load_time = load_time if load_time is not None else F.localtimestamp()
    L.create_table(spark, target_path, SALES, "order_id", buckets)

    def rebuild(affected: DataFrame) -> DataFrame:
        return upsert(affected, staging, "order_id", on_insert={"_ingested_at": load_time})

    L.rewrite_buckets(spark, target_path, SALES, "order_id", staging.select("order_id"), rebuild)


def batch_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                 transform: Callable[[DataFrame], DataFrame] | None = None,
                 buckets: int = L.DEFAULT_BUCKETS) -> DataFrame:
    """Stage the exported orders with totals and upsert them into the sales ledger.

    The ledger under the run folder starts as the stored ``order_ledger``
    (created empty with the sales schema when there is none). ``transform``
    runs on the source rows, before totals, and must keep their columns. All
    rows are staged; of rows with the same id the merge takes the one that
    came last in the export.
    """
    ensure_utc(spark)
    root = root or new_run_dir(spark, "batch_upsert")
    source = with_file_position(read_table(spark, data_dir, "seed_orders"))
    if transform is not None:
        source = transform(source)
    source = source.withColumnRenamed("id", "order_id").withColumn("order_total", order_total())
    staged = L.staging_overwrite(spark, source, f"{root}/staging/orders", T.StructType(
        STAGING_ORDERS.fields + [T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType())]))
    staging = latest_per_key(staged, "order_id", ["_file", "_row"])
    target_path = f"{root}/prod/sales"
    if not L.table_exists(spark, target_path):
        L.write_table(read_table(spark, data_dir, "order_ledger"), target_path, "overwrite",
                      "order_id", buckets)
    upsert_sales(spark, staging, target_path, buckets=buckets)
    return L.read_written(spark, target_path, SALES)
