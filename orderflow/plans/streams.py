"""Streaming jobs over the order-flow tables.

Each job streams one stored table as its input (a checkpointed file-source
read that takes only files it has not consumed), runs the query until the
input is exhausted (available-now trigger) and returns the table the query
maintains, read back. Tables and checkpoints go under a fresh run folder
below the work root; pass ``root`` to reuse one, and a rerun on the same
folder resumes from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import quality as Q
from orderflow.plans import checks
from orderflow.schemas import RAW_EVENTS, SEED_ORDERS, TYPED_ORDERS
from orderflow.session import ensure_utc, new_run_dir
from orderflow.sources import layers as L
from orderflow.sources.orders_table import create_orders_table, read_orders
from orderflow.sources.tables import FILES_PER_TRIGGER, read_table, read_table_stream, table_path
from orderflow.sources.topic import read_published_stream, read_topic_batch, read_topic_files, split_topic
from orderflow.streaming import aggregates as G
from orderflow.streaming import runner
from orderflow.streaming.ingest import (IngestPaths, read_landed_events, start_ingest,
                                        stream_landed_events)
from orderflow.streaming.promote import INSERT, UPSERT, PromotionPaths, start_promotion
from orderflow.streaming.replay import ReplayPaths, start_replay
from orderflow.streaming.topic_load import LOAD, TopicLoadPaths, start_topic_load, write_empty_load

INGEST_METRICS_SCHEMA = ("batch_id long, processed long, accepted long, rejected long, "
                         "rows_per_second double")
RAW_OUTPUT = ["topic", "partition", "offset", "event_id", "event_type", "payload", "created_at"]


MESSAGES_PER_BATCH = 1_000_000


def _root(spark: SparkSession, root: str | None, job: str) -> str:
    ensure_utc(spark)
    return root or new_run_dir(spark, job)


def run_ingest(spark: SparkSession, messages: DataFrame, root: str,
               trigger: runner.Trigger = runner.AVAILABLE_NOW, dedupe: bool = True) -> None:
    """Land a message stream in ``root/landing``; each batch's counts go to
    ``root/metrics/ingest`` under its batch id."""
    paths = IngestPaths(landing=landing_path(root), checkpoint=f"{root}/checkpoints/ingest")

    def record(batch: dict) -> None:
        seen = batch["observed"]
        row = (batch["batch_id"], seen.get("processed", batch["input_rows"]), seen.get("accepted"),
               seen.get("rejected"), batch["processed_rows_per_second"])
        (spark.createDataFrame([row], INGEST_METRICS_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{root}/metrics/ingest/batch={row[0]}"))

    runner.run(start_ingest(spark, messages, paths, trigger, dedupe), trigger, record=record)


def ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Counts and throughput of every batch that ``run_ingest`` landed under ``root``."""
    return spark.read.schema(INGEST_METRICS_SCHEMA).parquet(f"{root}/metrics/ingest").drop("batch")


def landing_path(root: str) -> str:
    return f"{root}/raw/landing"


def topic_stream(spark: SparkSession, data_dir: str, root: str, messages_per_batch: int,
                 trigger: runner.Trigger = runner.AVAILABLE_NOW) -> DataFrame:
    """The stored topic as a stream whose batches are bounded: by messages if what is there is read, by files if new ones are awaited."""
    path = table_path(data_dir, "order_messages")
    if trigger.available_now:
        return split_topic(spark, path, f"{root}/topic/split", messages_per_batch)
    return read_topic_files(spark, path, FILES_PER_TRIGGER)


def ingest_events(spark: SparkSession, data_dir: str, root: str | None = None, messages_per_batch: int = MESSAGES_PER_BATCH,
                  trigger: runner.Trigger = runner.AVAILABLE_NOW) -> DataFrame:
    """Land the topic's messages in the raw layer; returns the raw events.

    The default lands what is there, at most ``messages_per_batch`` at a time, and
    stops. ``trigger=runner.every("5 seconds")`` keeps landing new files and stops
    after five idle seconds.
    """
    root = _root(spark, root, "ingest_events")
    messages = topic_stream(spark, data_dir, root, messages_per_batch, trigger)
    run_ingest(spark, messages, root, trigger)
    return read_landed_events(spark, landing_path(root)).select(*RAW_OUTPUT)


def _promotion_paths(root: str, target: str | None = None, runs: str | None = None) -> PromotionPaths:
    return PromotionPaths(target=target or f"{root}/prod/orders", rejects=f"{root}/rejects/orders",
                          runs=runs or f"{root}/prod/runs", metrics=f"{root}/metrics/promotion",
                          checkpoint=f"{root}/checkpoints/promote")


def run_promotion(spark: SparkSession, raw_stream: DataFrame, paths: PromotionPaths, mode: str = INSERT,
                  trigger: runner.Trigger = runner.AVAILABLE_NOW) -> None:
    query = start_promotion(spark, raw_stream, paths, mode, trigger)
    runner.run(query, trigger)


def _promote(spark: SparkSession, data_dir: str, root: str | None, mode: str, job: str,
             buckets: int, trigger: runner.Trigger) -> DataFrame:
    root = _root(spark, root, job)
    paths = _promotion_paths(root)
    create_orders_table(spark, paths.target, read_table(spark, data_dir, "prod_orders"), buckets)
    raw = read_table_stream(spark, table_path(data_dir, "raw_order_events"), RAW_EVENTS)
    run_promotion(spark, raw, paths, mode, trigger)
    return read_orders(spark, paths.target)


def promote_orders(spark: SparkSession, data_dir: str, root: str | None = None,
                   buckets: int = L.DEFAULT_BUCKETS,
                   trigger: runner.Trigger = runner.AVAILABLE_NOW) -> DataFrame:
    """Promote new raw events into typed orders, inserting only unseen order ids.

    On demand by default; ``trigger=runner.every("1 minute", None)`` runs a
    promotion each minute in which new raw files arrived.
    """
    return _promote(spark, data_dir, root, INSERT, "promote_orders", buckets, trigger)


def promote_orders_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                          buckets: int = L.DEFAULT_BUCKETS,
                          trigger: runner.Trigger = runner.AVAILABLE_NOW) -> DataFrame:
    """Promote new raw events as an upsert: an order id's latest event wins."""
    return _promote(spark, data_dir, root, UPSERT, "promote_orders_upsert", buckets, trigger)


def stream_metrics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-batch counts, throughput and outcome of the ingest and promotion queries."""
    root = _root(spark, root, "stream_metrics")
    messages = read_topic_files(spark, table_path(data_dir, "order_messages"))
    run_ingest(spark, messages, root)
    ingest_df = ingest_metrics(spark, root).select(
        F.lit("ingest_events").alias("query"), "batch_id", "processed", "accepted", "rejected", "rows_per_second",
        F.lit("SUCCEEDED").alias("outcome"))
    paths = _promotion_paths(root)
    create_orders_table(spark, paths.target, read_table(spark, data_dir, "prod_orders"))
    raw = read_table_stream(spark, table_path(data_dir, "raw_order_events"), RAW_EVENTS)
    run_promotion(spark, raw, paths)
    promo = spark.read.parquet(paths.metrics).select(
        F.lit("promote_orders").alias("query"), "batch_id", "processed",
        F.col("promoted").alias("accepted"), "rejected",
        (F.col("processed") / F.greatest(
            F.timestamp_diff("MICROSECOND", "scheduled_time", "completed_time") / F.lit(1e6),
            F.lit(1e-3))).alias("rows_per_second"),
        F.col("state").alias("outcome"))
    return ingest_df.unionByName(promo)


def replay_orders(spark: SparkSession, data_dir: str, root: str | None = None,
                  rows_per_trigger: int = 10000) -> DataFrame:
    """Replay the exported orders onto a three-partition topic; returns the topic."""
    root = _root(spark, root, "replay_orders")
    paths = ReplayPaths(export=f"{root}/export/orders", topic=f"{root}/topic/order_events",
                        checkpoint=f"{root}/checkpoints/replay")
    runner.run_together(start_replay(spark, read_table(spark, data_dir, "seed_orders"), paths, rows_per_trigger))
    return read_topic_batch(spark, paths.topic).select("key", "value", "partition")


def replay_end_to_end(spark: SparkSession, data_dir: str, root: str | None = None,
                      rows_per_trigger: int = 10000) -> DataFrame:
    """Replay the exported orders through topic, raw landing and promotion into
    an empty orders table, then run the validation report over the result."""
    root = _root(spark, root, "replay_end_to_end")
    tables = f"{root}/tables"
    topic = f"{root}/topic/order_events"
    replay = start_replay(spark, read_table(spark, data_dir, "seed_orders").select(*SEED_ORDERS.fieldNames()),
                          ReplayPaths(export=f"{root}/export/orders", topic=topic,
                                      checkpoint=f"{root}/checkpoints/replay"), rows_per_trigger)
    runner.run_together(replay)
    run_ingest(spark, read_published_stream(spark, topic), root)
    paths = _promotion_paths(root, target=table_path(tables, "prod_orders"),
                             runs=table_path(tables, "task_history"))
    create_orders_table(spark, paths.target)
    run_promotion(spark, stream_landed_events(spark, landing_path(root)), paths)
    landed = read_landed_events(spark, landing_path(root))
    landed.select("event_id", "event_type", "payload", "created_at") \
        .write.mode("overwrite").parquet(table_path(tables, "raw_order_events"))
    report = checks.build_report(spark, tables, as_of=None)
    return checks.report_rows(spark, report)


def _stream_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, table_path(data_dir, "prod_orders"), TYPED_ORDERS)


def streaming_daily_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily order rows and revenue maintained as typed orders stream in."""
    root = _root(spark, root, "streaming_daily_orders")
    paths = G.AggregatePaths(result=f"{root}/result", checkpoint=f"{root}/checkpoint")
    runner.run(G.start_complete_aggregate(G.daily_state(_stream_orders(spark, data_dir)), paths,
                                          name="streaming_daily_orders"))
    return spark.read.parquet(paths.result).orderBy("order_date")


def streaming_product_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-product figures maintained as typed orders stream in."""
    root = _root(spark, root, "streaming_product_sales")
    paths = G.AggregatePaths(result=f"{root}/result", checkpoint=f"{root}/checkpoint")
    finalize = G.product_finalize(read_table(spark, data_dir, "seed_products"))
    runner.run(G.start_complete_aggregate(G.product_state(_stream_orders(spark, data_dir)), paths,
                                          finalize, name="streaming_product_sales"))
    return spark.read.parquet(paths.result)


def streaming_ingest_rates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Orders per minute of promotion, counted over the typed orders stream."""
    root = _root(spark, root, "streaming_ingest_rates")
    paths = G.AggregatePaths(result=f"{root}/result", checkpoint=f"{root}/checkpoint")
    runner.run(G.start_complete_aggregate(G.minute_state(_stream_orders(spark, data_dir)), paths,
                                          name="streaming_ingest_rates"))
    return spark.read.parquet(paths.result)


def streaming_payload_issues(spark: SparkSession, data_dir: str, root: str | None = None,
                             payload_root: str = "$.order") -> DataFrame:
    """Running payload-issue counts as raw events land."""
    root = _root(spark, root, "streaming_payload_issues")
    paths = G.AggregatePaths(result=f"{root}/result", checkpoint=f"{root}/checkpoint")
    G.write_zero_issues(spark, paths.result)
    raw = read_table_stream(spark, table_path(data_dir, "raw_order_events"), RAW_EVENTS)
    runner.run(G.start_complete_aggregate(G.issue_state(raw, payload_root), paths, Q.issues_as_rows,
                                          name="streaming_payload_issues"))
    return spark.read.parquet(paths.result)


def streaming_kpis(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running headline figures with exact distinct counts as typed orders stream in."""
    root = _root(spark, root, "streaming_kpis")
    paths = G.KpiPaths(result=f"{root}/result", history=f"{root}/state/history", checkpoint=f"{root}/checkpoint")
    G.write_empty_kpis(spark, paths.result)
    runner.run(G.start_running_kpis(spark, _stream_orders(spark, data_dir), paths))
    return spark.read.parquet(paths.result)


def streaming_topic_load(spark: SparkSession, data_dir: str, root: str | None = None,
                         messages_per_batch: int = MESSAGES_PER_BATCH) -> DataFrame:
    """Messages, bytes and newest offset per topic partition and hour, kept current while the topic is read."""
    root = _root(spark, root, "streaming_topic_load")
    paths = TopicLoadPaths(result=f"{root}/result", totals=f"{root}/state/totals", checkpoint=f"{root}/checkpoint")
    write_empty_load(spark, paths)
    runner.run(start_topic_load(spark, topic_stream(spark, data_dir, root, messages_per_batch), paths))
    return spark.read.schema(LOAD).parquet(paths.result)


def ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders promoted per minute and mean delay from raw landing to promotion."""
    ensure_utc(spark)
    return Q.ingest_rates(read_table(spark, data_dir, "prod_orders"),
                          read_table(spark, data_dir, "raw_order_events"))
