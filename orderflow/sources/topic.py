"""The order topic: Kafka, or its file form.

With a Kafka connector on the classpath, ``read_kafka`` / ``kafka_sink_options``
give the streaming source and sink; offsets live in the query checkpoint,
``startingOffsets`` picks earliest or latest for a new query, and
``maxOffsetsPerTrigger`` bounds each micro-batch. The file form is a Parquet
folder with Kafka's record schema (``key, value, topic, partition, offset,
timestamp, timestampType``); a streaming read of it picks up new files only,
and ``maxFilesPerTrigger`` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators.events import topic_partition
from orderflow.schemas import TOPIC_MESSAGES
from orderflow.sources.tables import FILES_PER_TRIGGER, stream_glob

TOPIC = "order-events"
PARTITIONS = 3


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
               starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Kafka topic (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def kafka_sink_options(bootstrap_servers: str, topic: str = TOPIC) -> dict[str, str]:
    """Producer options: gzip compression, acknowledgement by all in-sync replicas, three retries."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.compression.type": "gzip",
        "kafka.acks": "all",
        "kafka.retries": "3",
    }


# The file form written by a replay keeps each micro-batch in a ``batch_id`` folder.
PUBLISHED_TOPIC = T.StructType(TOPIC_MESSAGES.fields + [T.StructField("batch_id", T.LongType())])


def read_topic_files(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a stored topic dump (one file or a folder of files)."""
    reader = spark.readStream.schema(TOPIC_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


BATCH_FILES = 8  # read together by one micro-batch, so that it runs in several tasks


def split_topic(spark: SparkSession, path: str, split: str, messages_per_batch: int) -> DataFrame:
    """A stream over a stored topic dump that takes at most ``messages_per_batch`` messages at a time.

    File streams are bounded by files, and a dump may be one huge file. Each file
    of the dump is therefore copied once into small ones at ``split``; a later call
    adds only files that are new since. Needs no shuffle.
    """
    files = min(BATCH_FILES, messages_per_batch)
    copy = (read_topic_files(spark, path, FILES_PER_TRIGGER).writeStream.format("parquet")
            .option("maxRecordsPerFile", messages_per_batch // files)
            .option("checkpointLocation", f"{split.rstrip('/')}_checkpoint").trigger(availableNow=True).start(split))
    copy.awaitTermination()
    return spark.readStream.schema(TOPIC_MESSAGES).option("maxFilesPerTrigger", files).parquet(split)


def read_published_stream(spark: SparkSession, path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic folder written by a replay, as Kafka records."""
    reader = spark.readStream.schema(PUBLISHED_TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*TOPIC_MESSAGES.fieldNames())


def read_topic_batch(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic folder written by a replay, as Kafka records."""
    return spark.read.schema(PUBLISHED_TOPIC).parquet(path).select(*TOPIC_MESSAGES.fieldNames())


def publish_file_topic(events: DataFrame, path: str, topic: str = TOPIC,
                       partitions: int = PARTITIONS, mode: str = "append") -> None:
    """Batch-publish encoded events (``key, value``) to the file form of a topic.

    Rows are routed to topic partitions by key hash, so equal keys share a
    partition, and written one Spark task per topic partition; offsets
    increase in write order within each partition.
    """
    routed = events.withColumn("partition", topic_partition(F.col("key"), partitions)) \
        .repartition(partitions, "partition")
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    records = routed.select(
        "key", "value", F.lit(topic).alias("topic"), "partition", local.alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    records.write.mode(mode).parquet(path)


def publish_kafka(events: DataFrame, bootstrap_servers: str, topic: str = TOPIC) -> None:
    """Batch-publish encoded events to Kafka (needs the Kafka connector)."""
    events.write.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic)).save()
