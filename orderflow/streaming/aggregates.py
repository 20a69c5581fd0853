"""Dashboard figures kept current while typed orders (or raw events) stream in.

Keyed figures (per date, per product, per minute) and the payload-issue
counts are streaming aggregations: Spark keeps one state row per key in the
checkpointed state store, and after each micro-batch the whole result table
is replaced with the current state, so the table always equals a batch
aggregation over everything read so far. Orders are accepted however late
they arrive: there is no watermark, and no key is ever closed or dropped.

Exact distinct counts cannot be streaming aggregates, so the running KPIs drop
repeated ids with a keyed state store, which looks up only the ids of the
micro-batch, and add what is left to the totals of the batch before. Totals are
written under the batch id and the state has a version per batch, so a retried
batch finds the same new ids and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import analytics as A
from orderflow.operators import quality as Q
from orderflow.sources.layers import path_exists
from orderflow.streaming.runner import AVAILABLE_NOW, Trigger, unique_name
from orderflow.streaming.runner import state_partitions as sized_state


@dataclass
class AggregatePaths:
    result: str
    checkpoint: str


def start_complete_aggregate(aggregated: DataFrame, paths: AggregatePaths,
                             finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
                             trigger: Trigger = AVAILABLE_NOW, name: str = "aggregate",
                             state_partitions: int | None = None) -> StreamingQuery:
    """Run a streaming aggregation and replace ``paths.result`` after each batch;
    ``state_partitions`` sizes the aggregation state of a new checkpoint."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        finalize(batch).write.mode("overwrite").parquet(paths.result)

    writer = (aggregated.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", paths.checkpoint).queryName(unique_name(name)))
    with sized_state(aggregated.sparkSession, state_partitions):
        return trigger.apply(writer).start()


def daily_state(orders: DataFrame) -> DataFrame:
    """Order rows and revenue per UTC date of ``sold_at``."""
    return orders.groupBy(F.to_date("sold_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(A.line_total()).cast(A.REVENUE_TYPE).alias("daily_revenue"),
    )


def product_state(orders: DataFrame) -> DataFrame:
    """Per product id: quantity, revenue and order rows (catalogue joined on output)."""
    return A.product_totals(orders)


def product_finalize(products: DataFrame) -> Callable[[DataFrame], DataFrame]:
    catalogue = products.select("product_id", "product_name", "category")

    def finalize(state: DataFrame) -> DataFrame:
        return state.join(catalogue, "product_id", "inner").select(
            "product_id", "product_name", "category", "total_quantity", "total_revenue", "order_count")
    return finalize


def minute_state(orders: DataFrame) -> DataFrame:
    """Order rows per minute of ``ingested_at``; rows without it are left out."""
    return (orders.filter(F.col("ingested_at").isNotNull())
            .groupBy(F.date_trunc("minute", "ingested_at").cast("timestamp_ntz").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("orders")))


def issue_state(raw: DataFrame, root: str = "$.order") -> DataFrame:
    return Q.payload_issue_counts(raw, root)


def write_zero_issues(spark: SparkSession, path: str) -> None:
    """The issue table before any event: three rows of zero."""
    if not path_exists(spark, path):
        zeros = spark.createDataFrame([(0, 0, 0)],
                                      "null_order_id long, null_product_id long, negative_unit_price long")
        Q.issues_as_rows(zeros).write.mode("overwrite").parquet(path)


# Running KPIs with exact distinct counts ------------------------------------

@dataclass
class KpiPaths:
    result: str
    history: str
    checkpoint: str


_KPI_SCHEMA = ("batch_id long, total_orders long, total_revenue decimal(38,2), "
               "unique_customers long, unique_products long")


def kpi_figures(orders: DataFrame) -> DataFrame:
    """``kind`` and ``total`` of a stream: one ``order`` row per order with its line total, and one row
    per ``customer`` and ``product`` when its id first occurs."""
    ids = orders.select(F.inline(F.array(
        F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("id")),
        F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("id")),
    ))).filter(F.col("id").isNotNull()).dropDuplicates(["kind", "id"])
    totals = orders.select(F.lit("order").alias("kind"), A.line_total().alias("total"))
    return totals.unionByName(ids.select("kind"), allowMissingColumns=True)


def kpi_batch(spark: SparkSession, figures: DataFrame, batch_id: int, paths: KpiPaths) -> None:
    """Add one micro-batch of ``kpi_figures`` to the running KPIs."""
    counted = [F.count_if(F.col("kind") == kind).alias(kind) for kind in ("order", "customer", "product")]
    part = figures.agg(*counted, F.sum("total").alias("revenue")).collect()[0]  # the only action: each one would update the state
    prev = None
    if path_exists(spark, paths.history):
        prev = (spark.read.parquet(paths.history).filter(F.col("batch_id") < batch_id)
                .orderBy(F.col("batch_id").desc()).limit(1).first())
    revenues = [r for r in ((prev["total_revenue"] if prev else None), part["revenue"]) if r is not None]
    row = (batch_id, (prev["total_orders"] if prev else 0) + part["order"], sum(revenues) if revenues else None,
           (prev["unique_customers"] if prev else 0) + part["customer"],
           (prev["unique_products"] if prev else 0) + part["product"])
    current = spark.createDataFrame([row], _KPI_SCHEMA)
    current.write.mode("overwrite").parquet(f"{paths.history}/batch_id={batch_id}")
    current.drop("batch_id").write.mode("overwrite").parquet(paths.result)


def start_running_kpis(spark: SparkSession, orders: DataFrame, paths: KpiPaths,
                       trigger: Trigger = AVAILABLE_NOW, name: str = "streaming_kpis",
                       state_partitions: int | None = None) -> StreamingQuery:
    """Keep the headline figures of ``orders`` at ``paths.result``; ``state_partitions`` sizes the ids' state of a new checkpoint."""
    def process(batch: DataFrame, batch_id: int) -> None:
        kpi_batch(spark, batch, batch_id, paths)

    writer = (kpi_figures(orders).writeStream.outputMode("append").foreachBatch(process)
              .option("checkpointLocation", paths.checkpoint).queryName(unique_name(name)))
    with sized_state(spark, state_partitions):
        return trigger.apply(writer).start()


def write_empty_kpis(spark: SparkSession, path: str) -> None:
    """The KPI table before any order: no rows seen, revenue NULL."""
    if not path_exists(spark, path):
        spark.createDataFrame([(0, None, 0, 0)],
                              "total_orders long, total_revenue decimal(38,2), "
                              "unique_customers long, unique_products long") \
            .write.mode("overwrite").parquet(path)
