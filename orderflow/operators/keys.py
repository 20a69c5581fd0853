"""Typed orders that keep, or break, the keys of their table.

An order id is unique, and its product and customer exist. Rows are first
grouped with their exact copies, so repeated rows cost one row and a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.merge import order_key
from orderflow.schemas import TYPED_ORDERS

COLUMNS = TYPED_ORDERS.fieldNames()
# The row promoted first stays, as promotion never replaces an order; ties go by the other columns.
PREFERENCE = ["ingested_at", "sold_at", "product_id", "customer_id", "quantity", "unit_price"]

UNKNOWN_PRODUCT, UNKNOWN_CUSTOMER, REPEATED_ID = "unknown product", "unknown customer", "repeated order id"


def _judged(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each distinct row with its number of ``copies``, whether it is its id's ``stays`` row, and the ``reason`` if no copy may stay."""
    rows = orders.groupBy(*COLUMNS).agg(F.count("*").alias("copies"))
    rows = (rows.join(products.select("product_id", F.lit(True).alias("_product")), "product_id", "left")
            .join(customers.select("customer_id", F.lit(True).alias("_customer")), "customer_id", "left"))
    reason = F.when(F.col("_product").isNull(), UNKNOWN_PRODUCT).when(F.col("_customer").isNull(), UNKNOWN_CUSTOMER)
    rows = rows.select(*COLUMNS, "copies", reason.alias("reason"), order_key(PREFERENCE).alias("_place"))
    first = rows.where("reason is null").groupBy(F.col("order_id").alias("_id")).agg(F.min("_place").alias("_first"))
    return rows.join(first, F.col("order_id").eqNullSafe(F.col("_id")), "left").withColumn(
        "stays", F.col("reason").isNull() & (F.col("_place") == F.col("_first"))).drop("_id", "_place", "_first")


def keeping_keys(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row of ``orders`` for each order id that has a known product and customer."""
    return _judged(orders, products, customers).where("stays").select(*COLUMNS)


def breaches(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The other rows of ``orders``, each as often as it must go, with the ``reason``."""
    judged = _judged(orders, products, customers)
    gone = F.col("copies") - F.col("stays").cast("int")
    return judged.where(gone > 0).withColumn("_each", F.explode(F.sequence(F.lit(1), gone))).select(
        *COLUMNS, F.coalesce("reason", F.lit(REPEATED_ID)).alias("reason"))
