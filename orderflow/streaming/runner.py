"""Start, drive and stop streaming queries; collect their progress."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class Trigger:
    """How a query is driven.

    ``available_now`` processes everything present at start in bounded
    micro-batches and stops; ``every`` (for example ``"1 minute"``) runs
    a micro-batch per interval, and only when new input arrived. With
    ``every``, ``idle_stop_seconds`` stops the query once no input came for
    that long, so a run to completion ends by itself.
    """

    available_now: bool = True
    every: str | None = None
    idle_stop_seconds: float | None = 5.0

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.available_now or not self.every:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.every)


AVAILABLE_NOW = Trigger()


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions.

    A streaming query copies the session's settings when it starts and
    records its state partitioning in the checkpoint, so the shuffle
    partition count is only changed around ``start()``; a restarted query
    keeps the count it was created with.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def unique_name(name: str) -> str:
    """A query name no other active query has: names must be unique per session."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def every(interval: str, idle_stop_seconds: float | None = 5.0) -> Trigger:
    return Trigger(available_now=False, every=interval, idle_stop_seconds=idle_stop_seconds)


def run(query: StreamingQuery, trigger: Trigger = AVAILABLE_NOW, timeout_seconds: float | None = None,
        record: Callable[[dict], None] | None = None) -> None:
    """Block until the query ends: by itself (available-now), or after
    ``idle_stop_seconds`` without new input, or after ``timeout_seconds``.

    ``record`` gets the progress of each finished micro-batch once (see
    ``progress_row``). Spark keeps only the newest ones, so they are passed on
    while the query runs.
    """
    recorded: set[int] = set()

    def pass_on() -> None:
        for progress in query.recentProgress if record else []:
            batch_id = int(progress["batchId"])
            if "addBatch" in (progress.get("durationMs") or {}) and batch_id not in recorded:
                recorded.add(batch_id)
                record(progress_row(progress))

    started = time.monotonic()
    idle_since = None
    while query.isActive:
        query.awaitTermination(0.5)
        pass_on()
        progress = query.lastProgress
        busy = trigger.available_now or not trigger.every or query.status.get("isTriggerActive") or \
            bool(progress and progress.get("numInputRows", 0)) or query.status.get("isDataAvailable")
        now = time.monotonic()
        if busy:
            idle_since = None
        elif idle_since is None:
            idle_since = now
        if trigger.idle_stop_seconds is not None and idle_since is not None \
                and now - idle_since >= trigger.idle_stop_seconds:
            break
        if timeout_seconds is not None and now - started >= timeout_seconds:
            break
    if query.isActive:
        query.stop()
    pass_on()
    if query.exception():
        raise query.exception()


def run_together(queries: list[StreamingQuery]) -> None:
    """Block until all ``queries`` have ended; if one fails, the others are stopped."""
    try:
        for query in queries:
            run(query)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def progress_row(progress: dict) -> dict:
    """A finished micro-batch: its id, counts, rates and observed metrics."""
    observed = {}
    for metrics in (progress.get("observedMetrics") or {}).values():
        observed.update(metrics.asDict() if hasattr(metrics, "asDict") else dict(metrics))
    return {
        "batch_id": int(progress["batchId"]),
        "input_rows": int(progress.get("numInputRows") or 0),
        "processed_rows_per_second": float(progress.get("processedRowsPerSecond") or 0.0),
        "observed": observed,
    }
