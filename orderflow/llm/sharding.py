"""Sharding by virtual slots.

Records hash into a fixed number of slots, and a small table says which shard
each slot belongs to. Shards are balanced by assigning slots, largest first, to
the shard with the fewest bytes. When data or the number of shards change, the
next version of the table moves only the slots that a shard has beyond its fair
share, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.storage import free_name


def with_slot(records: DataFrame, keys: list[str], slots: int = 4096, slot: str = "slot") -> DataFrame:
    """Adds ``slot``, 0 to ``slots`` - 1, by the hash of ``keys``. Records alike in all of them share a slot."""
    if free_name(records, slot) != slot:
        raise ValueError(f"column {slot} exists")
    return records.withColumn(slot, F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))


def slot_totals(records: DataFrame, size: str, slot: str = "slot") -> DataFrame:
    """``slot``, ``bytes`` (the sum of ``size``, nulls as 0) and ``records`` for each slot in use."""
    return records.groupBy(F.col(slot).alias("slot")).agg(
        F.sum(F.coalesce(F.col(size), F.lit(0))).cast("long").alias("bytes"), F.count("*").alias("records"))


def assign_slots(totals: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The slot map ``slot, shard, bytes, records`` for shards 0 to ``shards`` - 1.

    Without ``current`` every slot is dealt anew. With the ``current`` map, a
    shard keeps its slots, largest first, up to an equal share of all bytes; the
    rest, new slots and those of shards that no longer exist are dealt to the
    emptiest shards. Both tables have at most one row per slot.
    """
    if current is None:
        known = totals.withColumn("shard", F.lit(None).cast("int"))
    else:
        known = totals.join(current.select("slot", "shard"), "slot", "left")
    known = known.withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot"))
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    known = known.select("*", (F.col("shard").isNotNull() & (filled <= share)).alias("stays"))
    slots = known.agg(F.sort_array(F.collect_list(F.struct(
        (~F.col("stays")).alias("moves"), (-F.col("bytes")).alias("negative"), "slot", "records",
        F.when(F.col("stays"), F.col("shard")).alias("shard")))).alias("slots"))

    def place(state, slot):
        emptiest = F.array_position(state["loads"], F.array_min(state["loads"])) - 1
        shard = F.coalesce(slot["shard"].cast("long"), emptiest)
        loads = F.transform(state["loads"], lambda load, i: F.when(i == shard, load - slot["negative"]).otherwise(load))
        return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(shard.cast("int"))).alias("shards"))

    empty = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.array().cast("array<int>").alias("shards"))
    dealt = slots.select("slots", F.aggregate("slots", empty, place)["shards"].alias("shards"))
    return dealt.select(F.explode(F.arrays_zip("slots", "shards")).alias("s")).select(
        "s.slots.slot", F.col("s.shards").alias("shard"), (-F.col("s.slots.negative")).alias("bytes"), "s.slots.records")


def write_slot_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Stores ``slot_map`` as ``version`` under ``folder`` and returns it as stored; an existing version is an error."""
    path = f"{folder.rstrip('/')}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(path)


def read_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/version={version}")


def place_records(records: DataFrame, slot_map: DataFrame, slot: str = "slot") -> DataFrame:
    """Adds ``shard`` to records with a slot. The map is broadcast: it has one row per slot."""
    places = slot_map.select(F.col("slot").alias(slot), "shard")
    return records.join(F.broadcast(places), slot)


def number_in_shard(records: DataFrame, slot_map: DataFrame, order: list[str], slot: str = "slot",
                    number: str = "number") -> DataFrame:
    """Adds ``shard`` and ``number``: the record's place in its shard, from 0 without gaps.

    Records are numbered slot by slot, each slot after the ones before it in the
    shard, so the largest sort is that of one slot, not of a shard. ``order``
    sorts within a slot; records alike in it are numbered in any order.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    first = free_name(records, "first")
    places = slot_map.select(F.col("slot").alias(slot), "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias(first))
    inside = F.row_number().over(Window.partitionBy(slot).orderBy(*order)) - 1
    return records.withColumn(number, inside).join(F.broadcast(places), slot).withColumn(
        number, F.col(number) + F.col(first)).drop(first)
