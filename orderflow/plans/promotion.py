"""Batch jobs of the event path: decode the topic, land raw events, promote
typed orders.

Promotion reads six fields of each raw payload, rejects an event when any
is absent, JSON null or unconvertible, keeps one event per order id and
inserts only ids the typed table does not hold yet. Targets live under a run
folder and start as a copy of the stored ``prod_orders``; rerunning a job on
the same folder inserts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import events as E
from orderflow.operators import quality as Q
from orderflow.schemas import TYPED_ORDERS
from orderflow.session import ensure_utc, new_run_dir
from orderflow.sources import layers as L
from orderflow.sources.orders_table import create_orders_table, insert_new_orders
from orderflow.sources.tables import read_table
from orderflow.streaming.ingest import landing_rows



def prepare_orders_target(spark: SparkSession, data_dir: str, target_path: str,
                          buckets: int = L.DEFAULT_BUCKETS) -> None:
    """Start the typed orders table at ``target_path`` as a copy of ``prod_orders``."""
    create_orders_table(spark, target_path, read_table(spark, data_dir, "prod_orders"), buckets)


def promotion_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events promotion refuses, with every failed field and why."""
    ensure_utc(spark)
    raw = read_table(spark, data_dir, "raw_order_events")
    return E.rejected_orders(E.extract_orders(raw)).select("event_id", "reasons")


def promote_flat_payloads(spark: SparkSession, data_dir: str, root: str | None = None,
                          buckets: int = L.DEFAULT_BUCKETS) -> DataFrame:
    """Recover orders from bare-order payloads and insert unseen order ids."""
    ensure_utc(spark)
    root = root or new_run_dir(spark, "promote_flat_payloads")
    raw = read_table(spark, data_dir, "raw_order_events")
    extracted = E.extract_orders(E.flat_payloads(raw), root="$")
    E.rejected_orders(extracted).select("event_id", "reasons") \
        .write.mode("overwrite").parquet(f"{root}/rejects/flat_payloads")
    target_path = f"{root}/prod/orders"
    prepare_orders_target(spark, data_dir, target_path, buckets)
    insert_new_orders(spark, E.accepted_orders(extracted), ["created_at", "event_id"],
                      target_path)
    return L.read_written(spark, target_path, TYPED_ORDERS)


def land_messages(spark: SparkSession, decoded: DataFrame, landing_path: str) -> None:
    """Overwrite the landing table with the decoded messages: accepted ones as
    raw events, the rest with their reason, partitioned by status and landing date."""
    (landing_rows(decoded).write.mode("overwrite")
     .partitionBy("status", "landing_date").parquet(landing_path))


def topic_to_orders(spark: SparkSession, data_dir: str, root: str | None = None,
                    buckets: int = L.DEFAULT_BUCKETS) -> DataFrame:
    """Backfill the typed orders from the whole topic in one batch.

    Messages are decoded once (kept in memory for the steps below) and
    landed in a raw table; events are extracted and validated, and per order
    id the message earliest by (send time, partition, offset) is inserted
    when the id is new.
    """
    ensure_utc(spark)
    root = root or new_run_dir(spark, "topic_to_orders")
    landing, target_path = f"{root}/raw/landing", f"{root}/prod/orders"
    messages = read_table(spark, data_dir, "order_messages")
    decoded = E.decode_messages(E.distinct_messages(messages)).cache()
    extracted = None
    try:
        land_messages(spark, decoded, landing)
        extracted = E.extract_orders(E.raw_events(decoded)).cache()
        E.rejected_orders(extracted).select("event_id", "reasons") \
            .write.mode("overwrite").parquet(f"{root}/rejects/orders")
        prepare_orders_target(spark, data_dir, target_path, buckets)
        insert_new_orders(spark, E.accepted_orders(extracted), ["sent_at", "partition", "offset"],
                          target_path)
    finally:
        decoded.unpersist()
        if extracted is not None:
            extracted.unpersist()
    return L.read_written(spark, target_path, TYPED_ORDERS)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that cannot become raw events, with the reason."""
    ensure_utc(spark)
    messages = read_table(spark, data_dir, "order_messages")
    return E.message_rejects(E.decode_messages(E.distinct_messages(messages)))


def envelope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct topic message, the envelope members of the wrong JSON kind."""
    ensure_utc(spark)
    return E.envelope_check(read_table(spark, data_dir, "order_messages"))


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable topic messages counted per topic partition and reason."""
    return Q.rejects_by_reason(message_rejects(spark, data_dir))
