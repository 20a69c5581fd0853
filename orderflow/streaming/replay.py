"""Replay stored orders as order events onto the topic.

The orders are exported to small CSV files and read back as a stream, so
many files per trigger that each micro-batch publishes at most
``rows_per_trigger`` events, in several tasks. Each row becomes one
``order_created`` envelope keyed by its id; the checkpoint records the
files already published, so a restarted replay resumes after them.

A micro-batch costs its planning and its commits, whatever its size. The
exported files are therefore dealt over ``LANES`` folders, each replayed by a query
of its own, so that these costs are paid side by side.

Published to Kafka when ``bootstrap_servers`` is given; otherwise to the
file form of the topic, where each batch is written under its own
``batch_id`` folder (a retried batch replaces its own folder) with the
Kafka record schema: partition from the key hash, offsets numbered per batch and task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import events as E
from orderflow.schemas import SEED_ORDERS
from orderflow.sources.csv import LANE, csv_export, csv_scan_stream
from orderflow.sources.layers import path_exists
from orderflow.sources.topic import PARTITIONS, TOPIC, kafka_sink_options
from orderflow.streaming.runner import AVAILABLE_NOW, Trigger, unique_name


FILES = 8  # read by one trigger
LANES = 8  # queries of one replay; a restart must find the same number


@dataclass
class ReplayPaths:
    export: str
    topic: str
    checkpoint: str


def file_topic_batch(events: DataFrame, batch_id: int, rows_per_trigger: int,
                     topic: str = TOPIC, partitions: int = PARTITIONS) -> DataFrame:
    """Kafka-shaped records for one bounded batch of encoded events.

    A batch has at most ``rows_per_trigger`` rows and ``FILES`` tasks. Each task
    numbers its rows within a range of its own, so offsets are unique per topic.
    """
    row, task = F.monotonically_increasing_id(), F.spark_partition_id().cast("bigint")
    first = (F.lit(batch_id).cast("bigint") * FILES + task) * rows_per_trigger
    numbered = events.coalesce(FILES).withColumn("_i", first + row - F.shiftleft(task, 33))
    return numbered.select(
        "key", "value", F.lit(topic).alias("topic"),
        E.topic_partition(F.col("key"), partitions).alias("partition"),
        F.col("_i").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def start_replay(spark: SparkSession, orders: DataFrame, paths: ReplayPaths,
                 rows_per_trigger: int = 1000, trigger: Trigger = AVAILABLE_NOW,
                 bootstrap_servers: str | None = None, topic: str = TOPIC,
                 partitions: int = PARTITIONS, name: str = "replay_orders") -> list[StreamingQuery]:
    """Export ``orders`` (seed schema) and start publishing them as events; returns the queries, one for each lane.

    A restart on the same paths keeps the existing export, so the checkpoint
    resumes after the files already published instead of seeing new ones.
    """
    files = min(FILES, rows_per_trigger)
    if not path_exists(spark, f"{paths.export}/_SUCCESS"):
        csv_export(orders.select(*SEED_ORDERS.fieldNames()), paths.export, rows_per_trigger // files, lanes=LANES)

    def publish(batch: DataFrame, number: int) -> None:
        (file_topic_batch(batch, number, rows_per_trigger, topic, partitions)
         .write.mode("overwrite").parquet(f"{paths.topic}/batch_id={number}"))

    def start(lane: int, export: str) -> StreamingQuery:
        events = E.encode_events(csv_scan_stream(spark, export, SEED_ORDERS, max_files_per_trigger=files))
        if bootstrap_servers:
            writer = events.writeStream.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic))
        else:
            writer = events.writeStream.foreachBatch(lambda batch, batch_id: publish(batch, batch_id * LANES + lane))
        writer = writer.option("checkpointLocation", f"{paths.checkpoint}/{LANE}={lane}").queryName(unique_name(name))
        return trigger.apply(writer).start()

    exports = {lane: f"{paths.export}/{LANE}={lane}" for lane in range(LANES)}
    exports = {lane: export for lane, export in exports.items() if path_exists(spark, export)}
    if not exports and not bootstrap_servers:
        publish(E.encode_events(orders.limit(0)), 0)  # without orders there is an empty topic
    return [start(lane, export) for lane, export in exports.items()]
