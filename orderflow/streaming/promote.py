"""Promote new raw events into the typed orders table, continuously.

The raw table is append-only, so a checkpointed streaming read of it is its
change stream: each micro-batch holds exactly the rows inserted since the
last one, and a trigger without new files runs no batch at all. Each batch
extracts and validates the order fields, keeps rejected events with their
reasons, merges accepted ones into the target (insert-only by default, or
upsert) and writes one row of run history.

Writes inside a batch are keyed by the batch id or checked against the
target, so a retried batch inserts nothing twice: rejects, metrics and the
run's row overwrite their batch folder, and inserts test every target key when they run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import events as E
from orderflow.schemas import RUNS
from orderflow.sources.orders_table import compact_orders_table, insert_new_orders, upsert_orders
from orderflow.streaming.runner import AVAILABLE_NOW, Trigger, unique_name

PROMOTION_TASK = "INGEST_ORDERS_TASK"
INSERT, UPSERT = "insert", "upsert"



@dataclass
class PromotionPaths:
    target: str
    rejects: str
    runs: str
    metrics: str
    checkpoint: str


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def promote_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: PromotionPaths,
                  mode: str = INSERT, root: str = "$.order", task_name: str = PROMOTION_TASK) -> dict:
    """Promote one micro-batch of raw events; returns its run record."""
    scheduled = _now()
    extracted = E.extract_orders(batch, root).persist()
    state, error = "SUCCEEDED", None
    counts = {"processed": 0, "accepted": 0, "rejected": 0}
    try:
        summary = extracted.agg(
            F.count(F.lit(1)).alias("processed"),
            F.count_if(F.size("reasons") == 0).alias("accepted"),
        ).first()
        counts = {"processed": summary["processed"], "accepted": summary["accepted"],
                  "rejected": summary["processed"] - summary["accepted"]}
        (E.rejected_orders(extracted).select("event_id", "reasons")
         .write.mode("overwrite").parquet(f"{paths.rejects}/batch_id={batch_id}"))
        accepted = E.accepted_orders(extracted)
        order = ["created_at", "event_id"]
        if mode == UPSERT:
            upsert_orders(spark, accepted, order, paths.target)
        else:
            insert_new_orders(spark, accepted, order, paths.target)
    except Exception as exc:
        state, error = "FAILED", str(exc)
        raise
    finally:
        extracted.unpersist()
        completed = _now()
        run = (task_name, state, scheduled, completed, error)
        spark.createDataFrame([run], RUNS).write.mode("overwrite").parquet(f"{paths.runs}/batch_id={batch_id}")
        metrics = [(task_name, batch_id, counts["processed"], counts["accepted"], counts["rejected"],
                    state, scheduled, completed)]
        spark.createDataFrame(
            metrics, "task_name string, batch_id long, processed long, promoted long, rejected long, "
                     "state string, scheduled_time timestamp_ntz, completed_time timestamp_ntz"
        ).write.mode("overwrite").parquet(f"{paths.metrics}/batch_id={batch_id}")
    return {"batch_id": batch_id, "state": state, **counts}


def start_promotion(spark: SparkSession, raw_stream: DataFrame, paths: PromotionPaths,
                    mode: str = INSERT, trigger: Trigger = AVAILABLE_NOW, root: str = "$.order",
                    task_name: str = PROMOTION_TASK,
                    name: str = "promote_orders") -> StreamingQuery:
    """Start the promotion query over a stream of raw events.

    Buckets of the target that have gathered many small files are packed after each batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        promote_batch(spark, batch, batch_id, paths, mode, root, task_name)
        compact_orders_table(spark, paths.target)

    writer = (
        raw_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", paths.checkpoint).queryName(unique_name(name))
    )
    return trigger.apply(writer).start()
