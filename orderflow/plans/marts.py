"""Tables that reports read instead of scanning all orders."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.timefmt import ntz_lit
from orderflow.operators import baskets, forecast, marts, segments
from orderflow.plans import upkeep
from orderflow.plans.dashboard import SALES_AS_OF
from orderflow.session import ensure_utc, new_run_dir
from orderflow.sources import layers as L
from orderflow.sources.tables import read_table

SALES_MART = ("category string, channel string, order_count bigint, total_quantity bigint, revenue decimal(38,2), "
              "unique_customers bigint, digest decimal(38,0), order_date date")
OVERLAP = timedelta(hours=1)  # orders may be stored a little after the time they carry


def _write_days(rows: DataFrame, path: str, mode: str = "dynamic") -> None:
    (rows.hint("rebalance", "order_date").write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("order_date").parquet(path))


def refresh_sales_mart(spark: SparkSession, orders: DataFrame, products: DataFrame, customers: DataFrame, path: str) -> None:
    """Bring the daily sales table at ``path`` up to date by replacing the days that have new orders.

    New are the orders promoted since the last refresh, which leaves a mark of its
    newest promotion time, and those without such a time. Changes that leave no
    new order behind are found by ``reconcile_sales_mart``.
    """
    until = L.newest_mark(spark, path, "_until_")
    newest = orders.agg(F.date_format(F.max("ingested_at"), "yyyyMMddHHmmss")).first()[0]
    if until:
        since = datetime.strptime(until, "%Y%m%d%H%M%S") - OVERLAP
        new = orders.where(F.col("ingested_at").isNull() | (F.col("ingested_at") >= ntz_lit(since)))
        days = new.select(F.to_date("sold_at").alias("day")).distinct()
        orders = orders.join(days, F.to_date("sold_at").eqNullSafe(F.col("day")), "left_semi")
    _write_days(marts.daily_sales(orders, products, customers), path, "dynamic" if until else "static")
    if newest:
        L.mark(spark, f"{path}/_until_{newest}")


def reconcile_sales_mart(spark: SparkSession, orders: DataFrame, products: DataFrame, customers: DataFrame, path: str) -> int:
    """Replace the days of the daily sales table whose orders, customers or products were corrected or removed; returns how many.

    All orders are read, but figures are computed for the changed days alone. A day
    left without orders keeps one row that counts none, which ``read_sales_mart`` skips.
    """
    changes = f"{path.rstrip('/')}_changes_{uuid.uuid4().hex}"  # the table can't be read while its days are replaced
    stored = spark.read.schema(SALES_MART).parquet(path)
    marts.changed_days(stored, orders, products, customers).write.parquet(changes)
    days = spark.read.schema("order_date date, order_count bigint").parquet(changes)
    found = days.count()
    if found:
        changed = orders.join(days, F.to_date("sold_at").eqNullSafe(F.col("order_date")), "left_semi")
        emptied = days.where("order_count = 0")
        _write_days(marts.daily_sales(changed, products, customers).unionByName(emptied, allowMissingColumns=True), path)
    L.remove_own_folder(spark, changes)
    return found


def read_sales_mart(spark: SparkSession, path: str) -> DataFrame:
    """The daily sales table at ``path``, a row for each day, category and channel with orders."""
    return spark.read.schema(SALES_MART).parquet(path).where("order_count > 0").select(
        "order_date", "category", "channel", "order_count", "total_quantity", "revenue", "unique_customers")


def _sales_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("prod_orders", "seed_products", "seed_customers")]


def sales_mart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily sales by product category and customer channel, stored by day; a rerun replaces days."""
    ensure_utc(spark)
    path = f"{root or new_run_dir(spark, 'sales_mart')}/marts/daily_sales"
    refresh_sales_mart(spark, *_sales_tables(spark, data_dir), path)
    return read_sales_mart(spark, path)


def sales_mart_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The daily sales table after the typed orders were repaired: only days that lost orders are computed again."""
    root = root or new_run_dir(spark, "sales_mart_refresh")
    sales_mart(spark, data_dir, root)
    _, products, customers = _sales_tables(spark, data_dir)
    path = f"{root}/marts/daily_sales"
    reconcile_sales_mart(spark, upkeep.repair_orders(spark, data_dir, root), products, customers, path)
    return read_sales_mart(spark, path)


def stock_cover(spark: SparkSession, data_dir: str, as_of=SALES_AS_OF, days: int = 30) -> DataFrame:
    """How long each catalogue product's stock lasts at its recent sales pace."""
    ensure_utc(spark)
    return marts.stock_cover(read_table(spark, data_dir, "seed_products"), read_table(spark, data_dir, "prod_orders"), as_of, days)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buying customer's latest order, number of orders and revenue, scored from 1 to 5."""
    ensure_utc(spark)
    return segments.customer_segments(read_table(spark, data_dir, "prod_orders"), read_table(spark, data_dir, "seed_customers"))


def demand_forecast(spark: SparkSession, data_dir: str, as_of="2025-08-04 00:00:00") -> DataFrame:
    """The units each catalogue product is expected to sell in the four weeks from ``as_of``, and what it sold."""
    ensure_utc(spark)
    return forecast.demand_forecast(read_table(spark, data_dir, "prod_orders"), read_table(spark, data_dir, "seed_products"), as_of)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products that the customers of each catalogue product most often buy too."""
    ensure_utc(spark)
    return baskets.bought_together(read_table(spark, data_dir, "prod_orders"), read_table(spark, data_dir, "seed_products"))
