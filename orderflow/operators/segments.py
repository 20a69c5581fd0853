"""Scoring customers by how recently, how often and how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.analytics import REVENUE_TYPE, line_total

_RANGES = 100


def score(rows: DataFrame, column: str, scores: int = 5) -> Column:
    """A column from 1 to ``scores``: 1 + the whole part of ``scores`` times the share of rows with a lower value.

    Equal values score alike. Where the score changes is found exactly without
    sorting all rows in one task: distinct values are counted in ranges, and only the
    ranges' totals are added up across them.
    """
    bounds = rows.agg(F.percentile_approx(column, F.array(*(F.lit(i / _RANGES) for i in range(1, _RANGES))))).first()[0]
    if not bounds:
        return F.lit(1)
    kind = rows.schema[column].dataType
    limits = F.array(*(F.lit(value).cast(kind) for value in sorted(set(bounds))))
    values = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")).withColumn(
        "range", F.size(F.filter(limits, lambda limit: limit <= F.col("value"))))
    before = values.groupBy("range").agg(F.sum("n").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("total"))
    inside = F.sum("n").over(Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1))
    lower = values.withColumn("inside", F.coalesce(inside, F.lit(0))).join(before, "range").select(
        "value", F.expr(f"{scores} * (before + inside) div total").alias("level"))
    steps = lower.agg(*(F.min(F.when(F.col("level") >= level, F.col("value"))) for level in range(1, scores))).first()
    return sum((F.when(F.col(column) >= F.lit(step).cast(kind), 1).otherwise(0) for step in steps if step is not None), F.lit(1))


def customer_segments(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Latest order, orders and revenue of each known customer who bought, each with a score from 1 to 5."""
    bought = orders.groupBy("customer_id").agg(
        F.max("sold_at").alias("last_order"), F.count("*").alias("order_count"), F.sum(line_total()).cast(REVENUE_TYPE).alias("revenue"))
    bought = bought.join(customers.select("customer_id"), "customer_id", "left_semi")
    scores = {"recency_score": "last_order", "frequency_score": "order_count", "monetary_score": "revenue"}
    return bought.select("*", *(score(bought, column).cast("int").alias(name) for name, column in scores.items()))
