"""Following orders through export, topic, raw landing and production.

Each table is reduced to one row per order id first; the four results are put
under each other and added up, so the tables are never joined to one another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import jsonpaths as J
from orderflow.operators.events import distinct_messages, payload_variant

COMPARED = ["customer_id", "product_id", "quantity", "sold_at", "unit_price"]
STAGES = ["exported", "sent", "landed", "promoted"]


def event_order_id(event: Column) -> Column:
    """The order id of an event: ``order.id``, or ``id`` when the object has no ``order``."""
    return F.when(J.member(event, "$.order").isNull(), J.as_long(event, "$.id")).otherwise(J.as_long(event, "$.order.id"))


def _counted(events: DataFrame, event: Column, stage: str) -> DataFrame:
    parsed = events.select(event.alias("event"))
    ids = parsed.select(F.when(J.is_object(F.col("event")), event_order_id(F.col("event"))).alias("order_id"))
    return ids.groupBy("order_id").agg(F.count("*").alias(stage))


def trace_orders(exports: DataFrame, messages: DataFrame, raw: DataFrame, orders: DataFrame) -> DataFrame:
    """How often each order id was exported, sent, landed and promoted, how far it came, and what changed on the way.

    ``exports`` has its rows' ``_file`` and ``_row``; the last row of an id
    counts. A field is ``changed`` if none of the id's production rows has the
    exported value. Ids that are absent or no integers are skipped.
    """
    exported = exports.groupBy(F.col("id").alias("order_id")).agg(
        F.count("*").alias("exported"), F.max_by(F.struct(*COMPARED), F.struct("_file", "_row")).alias("last"))
    text = F.col("value").cast("string")
    sent = _counted(distinct_messages(messages), F.when(F.is_valid_utf8(text), J.parse(text)), "sent")
    landed = _counted(raw, payload_variant(raw), "landed")

    # Bit i of ``differs`` stands for COMPARED[i].
    same = [F.bool_or(F.col(name).eqNullSafe(F.col(f"last.{name}"))) for name in COMPARED]
    differs = sum((F.when(found, 0).otherwise(1 << i) for i, found in enumerate(same)), F.lit(0))
    kinds = orders.groupBy("order_id", *COMPARED).agg(F.count("*").alias("copies"))
    promoted = kinds.join(exported.select("order_id", "last"), "order_id", "left").groupBy("order_id").agg(
        F.sum("copies").alias("promoted"), F.when(F.bool_or(F.col("last").isNotNull()), differs).alias("differs"))

    parts = [exported.drop("last"), sent, landed, promoted]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("order_id is not null")
    total = together.groupBy("order_id").agg(
        *(F.coalesce(F.sum(stage), F.lit(0)).alias(stage) for stage in STAGES), F.coalesce(F.max("differs"), F.lit(0)).alias("differs"))
    stage = F.coalesce(*(F.when(F.col(name) > 0, name) for name in reversed(STAGES)))
    changed = F.array_compact(F.array(*(F.when(F.col("differs").bitwiseAND(1 << i) > 0, name) for i, name in enumerate(COMPARED))))
    return total.select("order_id", *STAGES, stage.alias("stage"), changed.alias("changed"))
