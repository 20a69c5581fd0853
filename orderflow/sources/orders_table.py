"""The typed orders table as a merge target.

The table is bucketed by ``order_id`` (see ``orderflow.sources.layers``).
Inserting new ids appends to it; an upsert rewrites only the buckets of the
ids it touches. Both read only the buckets their ids fall in, and read them
when they run, so a retried batch finds its own earlier writes and inserts
nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators import events as E
from orderflow.operators.keys import breaches, keeping_keys
from orderflow.operators.merge import earliest_per_key, latest_per_key, new_keys_only, upsert
from orderflow.schemas import TYPED_ORDERS
from orderflow.sources import layers as L

KEY = "order_id"


def create_orders_table(spark: SparkSession, path: str, initial: DataFrame | None = None,
                        buckets: int = L.DEFAULT_BUCKETS) -> None:
    """Create the table at ``path`` when absent, from ``initial`` rows or empty."""
    if L.table_exists(spark, path):
        return
    if initial is None:
        L.create_table(spark, path, TYPED_ORDERS, KEY, buckets)
    else:
        L.write_table(initial.select(*TYPED_ORDERS.fieldNames()), path, "overwrite", KEY, buckets)


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    return L.read_written(spark, path, TYPED_ORDERS)


def _fields(accepted: DataFrame, order: Sequence[str]) -> DataFrame:
    extra = [c for c in order if c not in E.TYPED_FIELDS]
    return accepted.select(*E.TYPED_FIELDS, *extra)


def insert_new_orders(spark: SparkSession, accepted: DataFrame, order: Sequence[str], path: str,
                      ingested_at: Column | None = None) -> None:
    """Append, for each order id the table does not hold, its earliest
    accepted row under ``order``.

    Only target ids between the smallest and the largest new one are read: where
    ids rise with time, Parquet's statistics rule out most of the older files.
    The target's files are listed when the plan is built, so the rows this
    write appends are not part of the anti-join that chose them.
    """
    ingested_at = ingested_at if ingested_at is not None else F.localtimestamp()
    L.finish_swaps(spark, path)
    buckets = L.bucket_count(spark, path)
    first = earliest_per_key(_fields(accepted, order), KEY, list(order)).cache()
    try:
        ranges = L.key_ranges(first, KEY, buckets)
        if not ranges:
            return
        low, high = min(r[0] for r in ranges.values()), max(r[1] for r in ranges.values())
        existing = L.read_buckets(spark, path, TYPED_ORDERS, sorted(ranges)).where(F.col(KEY).between(low, high))
        fresh = new_keys_only(first, existing, KEY).select(
            *E.TYPED_FIELDS, ingested_at.cast("timestamp_ntz").alias("ingested_at"))
        L.write_table(fresh, path, "append", KEY)
    finally:
        first.unpersist()


def upsert_orders(spark: SparkSession, accepted: DataFrame, order: Sequence[str], path: str,
                  ingested_at: Column | None = None) -> None:
    """Apply, per order id, its latest accepted row under ``order``: every
    target row of the id takes its fields, new ids are inserted, and
    ``ingested_at`` of both is the promotion time. Nothing is deleted."""
    ingested_at = (ingested_at if ingested_at is not None else F.localtimestamp()).cast("timestamp_ntz")
    latest = latest_per_key(_fields(accepted, order), KEY, list(order)).select(*E.TYPED_FIELDS).cache()

    def rebuild(affected: DataFrame) -> DataFrame:
        return upsert(affected, latest, KEY, on_update={"ingested_at": ingested_at},
                      on_insert={"ingested_at": ingested_at})

    try:
        L.rewrite_buckets(spark, path, TYPED_ORDERS, KEY, latest.select(KEY), rebuild)
    finally:
        latest.unpersist()


def repair_orders_table(spark: SparkSession, path: str, products: DataFrame, customers: DataFrame, removed: str) -> None:
    """Remove the rows that break a key of the table (see ``operators.keys``) and keep them, with the reason, at ``removed``.

    Each repair writes its rows to a ``repair=<n>`` folder there before it
    replaces the buckets they were in, and marks it when done. A repair that was
    interrupted is finished, or done again into the same folder, by the next one.
    """
    number = 0
    while L.path_exists(spark, f"{removed}/_done_{number}"):
        number += 1
    if L.finish_swaps(spark, path) and L.path_exists(spark, f"{removed}/repair={number}"):
        L.mark(spark, f"{removed}/_done_{number}")
        number += 1
    log = f"{removed}/repair={number}"
    breaches(read_orders(spark, path), products, customers).write.mode("overwrite").parquet(log)
    touched = L.touched_buckets(spark.read.parquet(log), KEY, L.bucket_count(spark, path))
    L.replace_buckets(spark, path, TYPED_ORDERS, KEY, touched, lambda rows: keeping_keys(rows, products, customers),
                      lambda: L.mark(spark, f"{removed}/_done_{number}"))


def read_removed_orders(spark: SparkSession, removed: str) -> DataFrame:
    """All rows that repairs removed, with the reason of each."""
    return spark.read.schema(T.StructType([*TYPED_ORDERS.fields, T.StructField("reason", T.StringType())])).parquet(removed).drop("repair")


def compact_orders_table(spark: SparkSession, path: str, spare_files: int = 8, file_bytes: int = 128 << 20) -> int:
    """Rewrite the buckets whose rows lie in many small files; returns how many there were.

    A bucket may have ``spare_files`` more files than its bytes fill, so a table
    just compacted is left alone and one fed by many small appends keeps a
    bounded number of files. Rows are staged first, as in an upsert, so an
    interrupted run loses and repeats none.
    """
    L.finish_swaps(spark, path)
    crowded = L.small_file_buckets(spark, path, spare_files, file_bytes)
    L.replace_buckets(spark, path, TYPED_ORDERS, KEY, crowded)
    return len(crowded)
