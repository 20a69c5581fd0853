"""Land topic messages in the raw layer, continuously.

One checkpointed query reads the topic, decodes each message once and
appends every message to a landing table, a Parquet file sink partitioned
by ``status`` (``accepted`` or ``rejected``) and landing date. The raw
events table is the ``status=accepted`` part and the quarantine the
``status=rejected`` part; readers select a part with a partition filter.
The file sink commits each micro-batch exactly once through its own log, so
a restart after a stop neither loses nor repeats a message, and a stream
reading the landing table sees each committed file once. A bad message is
only ever a rejected row; it never fails a batch.

Copies of a message (same topic, partition and offset) are dropped with a
stateful deduplication; its state holds the message positions seen so far,
spread over the shuffle partitions by hash of the position. A Kafka source
never repeats a position, so pass ``dedupe=False`` there and keep no state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import events as E
from orderflow.schemas import LANDED_EVENTS
from orderflow.streaming.runner import AVAILABLE_NOW, Trigger, unique_name
from orderflow.streaming.runner import state_partitions as sized_state

INGEST_METRICS = "ingest"
ACCEPTED, REJECTED = "accepted", "rejected"

# Landing rows: raw event fields for accepted messages, the message bytes
# and reason for rejected ones, and the two partition columns.
LANDING = T.StructType(LANDED_EVENTS.fields + [
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("landing_date", T.DateType()),
])
RAW_COLUMNS = LANDED_EVENTS.fieldNames()
REJECT_COLUMNS = ["topic", "partition", "offset", "key", "value", "reason"]


@dataclass
class IngestPaths:
    landing: str
    checkpoint: str


def landing_rows(decoded: DataFrame) -> DataFrame:
    """Decoded messages in the landing shape; bytes are kept only for rejects."""
    rejected = F.col("reason").isNotNull()
    return decoded.select(
        *[F.when(~rejected, F.col(c)).alias(c) if c in ("event_id", "event_type", "payload") else F.col(c)
          for c in RAW_COLUMNS],
        F.when(rejected, F.col("key")).alias("key"),
        F.when(rejected, F.col("value")).alias("value"),
        "reason",
        F.when(rejected, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)).alias("status"),
        F.to_date("created_at").alias("landing_date"),
    )


def decoded_stream(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded messages with per-batch processed, accepted and rejected counts observed."""
    if dedupe:
        messages = messages.dropDuplicates(E.MESSAGE_KEY)
    decoded = E.decode_messages(messages)
    return decoded.observe(
        INGEST_METRICS,
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def start_ingest(spark: SparkSession, messages: DataFrame, paths: IngestPaths,
                 trigger: Trigger = AVAILABLE_NOW, dedupe: bool = True,
                 name: str = "ingest_events", state_partitions: int | None = None) -> StreamingQuery:
    """Start the landing query over the message stream; ``state_partitions``
    sizes the deduplication state of a new checkpoint."""
    writer = (
        landing_rows(decoded_stream(messages, dedupe))
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .partitionBy("status", "landing_date").queryName(unique_name(name))
    )
    with sized_state(spark, state_partitions):
        return trigger.apply(writer).start(paths.landing)


def read_landed_events(spark: SparkSession, landing: str) -> DataFrame:
    """The raw events of a landing table (its ``status=accepted`` part)."""
    return (spark.read.schema(LANDING).parquet(landing)
            .filter(F.col("status") == ACCEPTED).select(*RAW_COLUMNS))


def read_landed_rejects(spark: SparkSession, landing: str) -> DataFrame:
    """The quarantined messages of a landing table (its ``status=rejected`` part)."""
    return (spark.read.schema(LANDING).parquet(landing)
            .filter(F.col("status") == REJECTED).select(*REJECT_COLUMNS))


def stream_landed_events(spark: SparkSession, landing: str) -> DataFrame:
    """Append stream of the raw events landed so far and from now on."""
    return (spark.readStream.schema(LANDING).parquet(landing)
            .filter(F.col("status") == ACCEPTED).select(*RAW_COLUMNS))
