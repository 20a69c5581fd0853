"""Sales analytics over typed orders: the dashboard's questions.

Every function takes DataFrames and returns a lazy DataFrame. Revenue always
uses the order's own price (``quantity * unit_price``) in exact decimals.

Plans are shaped for large fact tables:

* per-product figures aggregate the orders first (a partial, map-side
  aggregation that shrinks the fact table to one row per product and
  partition) and join the catalogue afterwards, so the join sees one row per
  product instead of one per order;
* time windows compare the bare ``sold_at`` column with a literal, which the
  Parquet reader receives as a pushed filter;
* top-k reports sort and limit, which Spark runs as a per-partition top-k
  (``TakeOrderedAndProject``) instead of a global sort;
* joins to the dimensions are plain equi-joins: adaptive execution
  broadcasts a dimension when its measured size is under the broadcast
  threshold and falls back to a sort-merge join (with skew splitting) above it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.timefmt import hours_before, midnight_days_before

REVENUE_TYPE = "decimal(38,2)"


def line_total(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """``quantity * unit_price`` as an exact decimal (``decimal(31,2)``)."""
    return F.col(quantity) * F.col(unit_price)


def trailing_hours(df: DataFrame, as_of: datetime | str, hours: float,
                   col: str = "sold_at") -> DataFrame:
    """Rows at or after ``as_of`` minus ``hours``; there is no upper bound."""
    return df.filter(F.col(col) >= hours_before(as_of, hours))


def trailing_days(df: DataFrame, as_of: datetime | str, days: int,
                  col: str = "sold_at") -> DataFrame:
    """Rows from midnight ``days`` dates before ``as_of``; no upper bound.

    ``days=7`` spans eight calendar dates ending on ``as_of``'s date.
    """
    return df.filter(F.col(col) >= midnight_days_before(as_of, days))


def _kpi_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(line_total()).cast(REVENUE_TYPE).alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    ]


def kpis(orders: DataFrame) -> DataFrame:
    """One row: orders, revenue, distinct customers and distinct products.

    Revenue is NULL over no rows. The two distinct counts run as one
    aggregation (Spark expands each row once per distinct column and
    partially aggregates on the key before the shuffle).
    """
    return orders.agg(*_kpi_columns())


def kpis_extended(orders: DataFrame, as_of: datetime | str, hours: float = 24) -> DataFrame:
    """``kpis`` plus orders sold in the last ``hours`` and the mean quantity."""
    recent = F.col("sold_at") >= hours_before(as_of, hours)
    return orders.agg(
        *_kpi_columns(),
        F.count_if(recent).alias("orders_24h"),
        F.avg(F.col("quantity").cast("double")).alias("avg_quantity"),
    )


def kpis_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``kpis`` with HyperLogLog++ estimates for the distinct counts.

    Counting and revenue stay exact. The estimates need no shuffle of the
    ids: each task builds a fixed-size sketch (about ``(1.04 / rsd) ** 2``
    registers) and only the sketches are merged, so memory does not grow
    with the number of customers or products.
    """
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(line_total()).cast(REVENUE_TYPE).alias("total_revenue"),
        F.approx_count_distinct("customer_id", rsd).alias("unique_customers"),
        F.approx_count_distinct("product_id", rsd).alias("unique_products"),
    )


def product_totals(orders: DataFrame) -> DataFrame:
    """Quantity, revenue and order rows per ``product_id`` (orphans included)."""
    return orders.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum(line_total()).cast(REVENUE_TYPE).alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
    )


def product_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Figures per catalogue product that has orders.

    Orders with an unknown product drop out and products without orders are
    absent (an inner join). The catalogue key is unique, so aggregating
    before the join gives the same rows as joining first.
    """
    catalogue = products.select("product_id", "product_name", "category")
    return product_totals(orders).join(catalogue, "product_id", "inner").select(
        "product_id", "product_name", "category",
        "total_quantity", "total_revenue", "order_count",
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """First ``k`` rows under ``order`` with a 1-based ``rank`` column.

    The limit runs as a distributed top-k; numbering happens on at most ``k``
    rows, so the window without partitions is harmless.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_name, *df.columns)


def top_products(sales: DataFrame, k: int = 5, by: str = "total_revenue") -> DataFrame:
    """The ``k`` products with the most ``by``; the lower id wins a tie."""
    return top_k(sales, [F.col(by).desc_nulls_last(), F.col("product_id").asc()], k)


def top_products_approx(orders: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top products by revenue estimated in double precision.

    Summing doubles instead of 38-digit decimals keeps the aggregation
    buffers primitive, at a relative error far below one part per million.
    Products absent from the catalogue are removed with a semi-join after the
    aggregation, so the catalogue is never joined to the fact rows.
    """
    est = orders.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("double") * F.col("unit_price").cast("double"))
        .alias("est_revenue"),
    )
    known = est.join(products.select("product_id"), "product_id", "left_semi")
    return top_k(known, [F.col("est_revenue").desc_nulls_last(), F.col("product_id").asc()], k)


def orders_with_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders joined to their catalogue product; unknown products drop out."""
    catalogue = products.select("product_id", "product_name", "category", "stock_quantity")
    return orders.join(catalogue, "product_id", "inner").select(
        *orders.columns, "product_name", "category", "stock_quantity")


def orders_enriched(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with customer and product names and the line total.

    Inner star join: an order needs a known customer and a known product.
    """
    cust = customers.select("customer_id", F.col("name").alias("customer_name"))
    prod = products.select("product_id", "product_name")
    return (
        orders.join(cust, "customer_id", "inner")
        .join(prod, "product_id", "inner")
        .select(
            "order_id", "customer_id", "customer_name", "product_id", "product_name",
            "quantity", "unit_price", "sold_at", line_total().alias("total_amount"),
        )
    )


ORDER_TIEBREAK = ["order_id", "product_id", "customer_id", "quantity", "unit_price"]


def recent_orders(orders: DataFrame, customers: DataFrame, products: DataFrame,
                  as_of: datetime | str, hours: float = 24, limit: int = 20) -> DataFrame:
    """Newest ``limit`` enriched orders sold in the last ``hours``.

    The time filter is applied to the fact scan before the joins; the limit
    applies after them, so orders of unknown customers or products never
    take a place.
    """
    window = trailing_hours(orders, as_of, hours)
    enriched = orders_enriched(window, customers, products)
    order = [F.col("sold_at").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ORDER_TIEBREAK]
    return top_k(enriched, order, limit, rank_name="rn")


def daily_orders(orders: DataFrame, as_of: datetime | str | None = None,
                 days: int | None = None) -> DataFrame:
    """Order rows and revenue per UTC date of ``sold_at``, oldest first.

    With ``as_of`` and ``days`` only dates from midnight ``days`` before
    ``as_of``'s date count (and any later ones); without them, every date.
    Dates without orders are absent.
    """
    if as_of is not None and days is not None:
        orders = trailing_days(orders, as_of, days)
    return (
        orders.groupBy(F.to_date("sold_at").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(line_total()).cast(REVENUE_TYPE).alias("daily_revenue"),
        )
        .orderBy("order_date")
    )


def latest_orders(orders: DataFrame, limit: int | None = 10) -> DataFrame:
    """The ``limit`` newest orders with a 1-based ``rn``, or all orders newest first, not numbered, when it is None."""
    order = [F.col("sold_at").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ORDER_TIEBREAK + ["ingested_at"]]
    if limit is None:
        return orders.orderBy(*order)
    return top_k(orders, order, limit, rank_name="rn")


def table_preview(df: DataFrame, order_by: list[str], n: int = 10) -> DataFrame:
    """First ``n`` rows of a table under a stable ascending order (nulls last)."""
    return top_k(df, [F.col(c).asc_nulls_last() for c in order_by], n, rank_name="rn")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeated and identical rows included.

    Each count is a column-free aggregate, which Parquet answers from file
    footers without reading row data.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
