"""Hourly load of each topic partition, counted while the topic is read.

A dump may repeat a message, so a message counts only if its offset is new. Seen
offsets are kept as ranges: one state row for every ``BLOCK`` offsets of a
partition holds the ranges seen there, usually a single one, where remembering
each message would take a row each. Blocks also spread a busy partition over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from orderflow.sources.layers import path_exists
from orderflow.streaming.runner import AVAILABLE_NOW, Trigger, unique_name

BLOCK = 1 << 20
LOAD = "topic string, partition int, hour_start timestamp_ntz, messages bigint, value_bytes bigint, last_offset bigint"
KEYS = ["topic", "partition", "hour_start"]


@dataclass
class TopicLoadPaths:
    result: str
    totals: str
    checkpoint: str


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the distinct ``offsets`` lie outside the sorted ranges, and the ranges with them (ends included)."""
    at = np.searchsorted(starts, offsets, side="right") - 1
    new = (at < 0) | (offsets > ends[at]) if len(starts) else np.ones(len(offsets), bool)
    first, last = np.concatenate((starts, offsets[new])), np.concatenate((ends, offsets[new]))
    order = np.argsort(first)
    first, last = first[order], last[order]
    apart = np.flatnonzero(first[1:] > last[:-1] + 1)
    return new, first[np.concatenate(([0], apart + 1))], last[np.concatenate((apart, [len(last) - 1]))]


def _count_new(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The hourly load of one block's messages that are new, by the ranges in ``state``."""
    rows = pd.concat(list(batches)).drop_duplicates("offset")
    seen = [np.array(side, np.int64) for side in state.get] if state.exists else [np.zeros(0, np.int64)] * 2
    new, *ranges = add_offsets(*seen, rows["offset"].to_numpy())
    state.update(tuple(side.tolist() for side in ranges))
    found = rows[new].groupby("hour_start", as_index=False).agg(
        messages=("offset", "size"), value_bytes=("size", "sum"), last_offset=("offset", "max"))
    found.insert(0, "partition", key[1])
    found.insert(0, "topic", key[0])
    yield found


def new_load(messages: DataFrame) -> DataFrame:
    """A stream of hourly figures that each batch adds, one row or more per key."""
    rows = messages.select(
        "topic", "partition", F.expr(f"offset div {BLOCK}").alias("block"), "offset",
        F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour_start"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("size"))
    return rows.groupBy("topic", "partition", "block").applyInPandasWithState(
        _count_new, LOAD, "starts array<bigint>, ends array<bigint>", "update", "NoTimeout")


def _summed(load: DataFrame) -> DataFrame:
    return load.groupBy(*KEYS).agg(F.sum("messages").alias("messages"), F.sum("value_bytes").alias("value_bytes"),
                                   F.max("last_offset").alias("last_offset"))


def start_topic_load(spark: SparkSession, messages: DataFrame, paths: TopicLoadPaths, trigger: Trigger = AVAILABLE_NOW,
                     name: str = "topic_load") -> StreamingQuery:
    """Keep ``paths.result`` equal to the load of all messages read so far.

    Each batch's totals are stored under its id and built on those of the batch
    before, so a batch that is run again after a stop replaces its own.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, paths.totals):
            earlier = spark.read.parquet(paths.totals).where(F.col("batch_id") < batch_id)
            last = earlier.agg(F.max("batch_id")).first()[0]
            batch = batch.union(earlier.where(F.col("batch_id") == last).select(*batch.columns))
        totals = f"{paths.totals}/batch_id={batch_id}"
        _summed(batch).write.mode("overwrite").parquet(totals)
        spark.read.schema(LOAD).parquet(totals).coalesce(1).write.mode("overwrite").parquet(paths.result)

    writer = (new_load(messages).writeStream.outputMode("update").foreachBatch(add)
              .option("checkpointLocation", paths.checkpoint).queryName(unique_name(name)))
    return trigger.apply(writer).start()


def write_empty_load(spark: SparkSession, paths: TopicLoadPaths) -> None:
    """The result before any message: no rows."""
    if not path_exists(spark, paths.result):
        spark.createDataFrame([], LOAD).write.parquet(paths.result)
