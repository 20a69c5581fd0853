"""Aggregates of typed orders that are stored for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.timefmt import hours_before
from orderflow.operators.analytics import REVENUE_TYPE, line_total

UNKNOWN = "unknown"


def _sales_rows(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its day, category and channel, and a hash of all that the daily figures take from it."""
    channel = F.lower(F.trim("channel"))
    categories = products.select("product_id", "category")
    channels = customers.select("customer_id", F.when(channel != "", channel).alias("channel"))
    rows = orders.select(F.to_date("sold_at").alias("order_date"), "product_id", "customer_id", "quantity", line_total().alias("total"))
    rows = rows.join(categories, "product_id", "left").join(channels, "customer_id", "left").na.fill(UNKNOWN, ["category", "channel"])
    return rows.withColumn("hash", F.xxhash64("category", "channel", "customer_id", "quantity", "total").cast("decimal(20,0)"))


def daily_sales(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, quantity, revenue and customers per day, product category and customer channel.

    Channels are compared without case and surrounding spaces; what has no
    category or channel is ``unknown``. ``digest`` tells whether the orders behind a row changed.
    """
    return _sales_rows(orders, products, customers).groupBy("order_date", "category", "channel").agg(
        F.count("*").alias("order_count"), F.sum("quantity").alias("total_quantity"),
        F.sum("total").cast(REVENUE_TYPE).alias("revenue"), F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("hash").cast("decimal(38,0)").alias("digest"))


def changed_days(stored: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The days whose rows of ``stored``, made by ``daily_sales``, no longer follow from the tables, and their present ``order_count``.

    Only sums per day are shuffled, so this costs far less than the figures themselves.
    """
    new = _sales_rows(orders, products, customers).select("order_date", F.lit(1).alias("rows"), F.lit(1).alias("now"), "hash")
    old = stored.select("order_date", (-F.col("order_count")).alias("rows"), F.lit(0).alias("now"),
                        (-F.coalesce("digest", F.lit(0))).alias("hash"))
    sums = new.union(old).groupBy("order_date").agg(*[F.sum(c).alias(c) for c in ("rows", "now", "hash")])
    return sums.where("rows != 0 or hash != 0").select("order_date", F.col("now").alias("order_count"))


def stock_cover(products: DataFrame, orders: DataFrame, as_of, days: int = 30) -> DataFrame:
    """How many days the stock of each product lasts at the pace of the last ``days``; NULL without sales."""
    recent = orders.where((F.col("quantity") > 0) & (F.col("sold_at") >= hours_before(as_of, 24 * days)))
    sold = recent.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    units = F.coalesce("units_sold", F.lit(0))
    return products.join(sold, "product_id", "left").select(
        "product_id", "product_name", "category", "stock_quantity", units.alias("units_sold"),
        F.when(units > 0, F.col("stock_quantity") * F.lit(days).cast("double") / units).alias("days_left"))
