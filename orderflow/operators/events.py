"""Order events: encode orders as topic messages, decode messages into raw
rows, and extract typed orders from raw payloads.

Messages follow the Kafka record schema (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``). A value is a UTF-8 JSON envelope
``{"event_type", "timestamp", "order": {...}}``. Decoding never fails on a
bad message: it tags each one with a reject reason instead, so accepted plus
rejected rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions import jsonpaths as J
from orderflow.functions.ids import message_event_id
from orderflow.functions.timefmt import ISO_MICROS_OFFSET, iso_text

EVENT_ORDER_CREATED = "order_created"
EVENT_UNKNOWN = "unknown"

# Reject reasons of undecodable messages.
REASON_NULL_VALUE = "null_value"
REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECT = "not_object"

MESSAGE_KEY = ["topic", "partition", "offset"]


# Encoding ---------------------------------------------------------------

def encode_events(orders: DataFrame, sent_at: Column | None = None,
                  event_type: str = EVENT_ORDER_CREATED) -> DataFrame:
    """Wrap each order row (``id, product_id, customer_id, quantity,
    unit_price, sold_at``) in an envelope; returns ``key, value``.

    The key is the id as decimal text (NULL key for a NULL id), so equal
    ids land on one topic partition. Null fields are written as JSON null,
    ``sold_at`` as ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` and the send time as
    ISO-8601 UTC.
    """
    sent_at = sent_at if sent_at is not None else F.current_timestamp()
    order = F.struct(
        F.col("id"), F.col("product_id"), F.col("customer_id"), F.col("quantity"),
        F.col("unit_price"), iso_text("sold_at").alias("sold_at"),
    )
    envelope = F.struct(
        F.lit(event_type).alias("event_type"),
        iso_text(sent_at, ISO_MICROS_OFFSET).alias("timestamp"),
        order.alias("order"),
    )
    return orders.select(
        F.col("id").cast("string").cast("binary").alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def topic_partition(key: Column, partitions: int) -> Column:
    """Partition of a message key: equal keys (NULL included) share one."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


# Decoding ---------------------------------------------------------------

def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    A topic position holds one record, so copies of it in a dump are
    identical rows; dropping identical rows is a hash aggregation on the
    row with no aggregation buffer, where keeping the first row per key
    would need a sort-based aggregation over the binary columns.
    """
    return messages.distinct()


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated after ``df``'s columns.

    A plain ``filter`` on a column computed from parsed JSON is pushed below
    the projection and parses every row a second time; emitting the row
    from a generator keeps one evaluation of each column.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def _with_order_member(text: Column, v: Column) -> Column:
    """Object text with ``"order": {}`` added when the member is absent."""
    absent = J.member(v, "$.order").isNull()
    empty = F.schema_of_variant(v) == F.lit("OBJECT<>")
    added = F.when(empty, F.lit('{"order":{}}')).otherwise(
        F.regexp_replace(text, r"\}\s*$", ',"order":{}}'))
    return F.when(absent, added).otherwise(text)


def decode_messages(messages: DataFrame, arrival: Column | None = None) -> DataFrame:
    """Tag each message with its reject ``reason`` (NULL when accepted) and
    the raw-row fields of accepted ones.

    Accepted: a non-null value holding valid UTF-8 text of one JSON object.
    ``event_type`` is the top-level string exactly as sent, ``unknown`` when
    absent or JSON null, and the JSON text of any other value. ``payload``
    is the whole object as a variant, with an empty ``order`` object added
    when it has none. ``event_id`` is derived from the message position, so
    a re-read message keeps its id. ``created_at`` is the arrival time.
    """
    arrival = arrival if arrival is not None else F.localtimestamp()
    text = F.col("value").cast("string")
    stage = messages.select(
        *messages.columns,
        text.alias("_text"),
        F.when(F.is_valid_utf8(text), J.parse(text)).alias("_v"),
    )
    v = F.col("_v")
    reason = (
        F.when(F.col("value").isNull(), F.lit(REASON_NULL_VALUE))
        .when(v.isNull(), F.lit(REASON_NOT_JSON))
        .when(~J.is_object(v), F.lit(REASON_NOT_OBJECT))
    )
    event_type = F.coalesce(J.as_text(v, "$.event_type"), F.lit(EVENT_UNKNOWN))
    sent_at = (F.col("timestamp").cast("timestamp_ntz") if "timestamp" in messages.columns
               else F.lit(None).cast("timestamp_ntz"))
    return stage.select(
        *messages.columns,
        reason.alias("reason"),
        message_event_id().alias("event_id"),
        event_type.alias("event_type"),
        F.when(J.member(v, "$.order").isNull(), J.parse(_with_order_member(F.col("_text"), v)))
        .otherwise(v).alias("payload"),
        arrival.alias("created_at"),
        sent_at.alias("sent_at"),
    )


def raw_events(decoded: DataFrame) -> DataFrame:
    """Accepted messages as raw rows: position, event id, type, payload, arrival and send time."""
    cols = decoded.select("topic", "partition", "offset", "event_id", "event_type", "payload",
                          "created_at", "sent_at", "reason")
    return keep_rows(cols, F.col("reason").isNull()).drop("reason")


def message_rejects(decoded: DataFrame) -> DataFrame:
    """Rejected messages, bytes unchanged, with the reason."""
    cols = decoded.select("topic", "partition", "offset", "key", "value", "reason")
    return keep_rows(cols, F.col("reason").isNotNull())


def envelope_check(messages: DataFrame) -> DataFrame:
    """Per message, which envelope members have the wrong JSON kind.

    ``failures`` is ``["not_object"]`` when the value is not one JSON
    object; otherwise a sorted subset of ``event_type`` (not a string),
    ``order`` (not an object) and ``timestamp`` (not a string). Only kinds
    are tested, never contents.
    """
    text = F.col("value").cast("string")
    stage = distinct_messages(messages).select(
        *MESSAGE_KEY, F.when(F.is_valid_utf8(text), J.parse(text)).alias("_v"))
    v = F.col("_v")
    member_fails = F.array_compact(F.array(
        F.when(~J.is_string(J.member(v, "$.event_type")), F.lit("event_type")),
        F.when(~J.is_object(J.member(v, "$.order")), F.lit("order")),
        F.when(~J.is_string(J.member(v, "$.timestamp")), F.lit("timestamp")),
    ))
    failures = F.when(v.isNull() | ~J.is_object(v), F.array(F.lit(REASON_NOT_OBJECT))).otherwise(member_fails)
    return stage.select(*MESSAGE_KEY, failures.alias("failures")).select(
        *MESSAGE_KEY, (F.size("failures") == 0).alias("ok"), "failures")


# Extraction -------------------------------------------------------------

# Typed order fields: output name, payload member and reader.
ORDER_FIELD_READERS = (
    ("order_id", "id", J.long_value),
    ("product_id", "product_id", J.long_value),
    ("customer_id", "customer_id", J.long_value),
    ("quantity", "quantity", J.long_value),
    ("unit_price", "unit_price", J.money_value),
    ("sold_at", "sold_at", J.utc_time_value),
)
TYPED_FIELDS = [name for name, _, _ in ORDER_FIELD_READERS]


def payload_variant(raw: DataFrame, col: str = "payload") -> Column:
    """The payload as a variant, whether stored as variant or as JSON text."""
    dtype = raw.schema[col].dataType
    return F.col(col) if isinstance(dtype, T.VariantType) else J.parse(col)


def extract_orders(raw: DataFrame, root: str = "$.order") -> DataFrame:
    """Typed order fields of each raw event plus the list of failed fields.

    ``reasons`` is a sorted array of ``<field>:missing`` (absent, JSON null,
    or no order object at ``root``) and ``<field>:invalid`` (present but not
    convertible); it is empty for a promotable event. Price sign, quantity
    and event type are not tested. All raw columns except the payload are
    kept.

    The payload is walked once to the order object and once per member;
    every test and conversion then works on that member's value.
    """
    keep = [c for c in raw.columns if c != "payload"]
    v = payload_variant(raw)
    order = v if root == "$" else J.object_member(v, root)
    stage = raw.select(*keep, J.object_member(order, "$").alias("_o") if root == "$" else order.alias("_o"))
    members = stage.select(*keep, *[J.member(F.col("_o"), f"$.{m}").alias(f"_m_{name}")
                                    for name, m, _ in ORDER_FIELD_READERS])
    fields, reasons = [], []
    for name, _, reader in ORDER_FIELD_READERS:
        m = F.col(f"_m_{name}")
        value = reader(m)
        fields.append(value.alias(name))
        reasons.append(F.when(J.is_null_value(m), F.lit(f"{name}:missing"))
                       .when(value.isNull(), F.lit(f"{name}:invalid")))
    typed = members.select(*keep, *fields, F.array(*reasons).alias("_reasons"))
    return typed.select(*keep, *TYPED_FIELDS,
                        F.array_sort(F.array_compact(F.col("_reasons"))).alias("reasons"))


def accepted_orders(extracted: DataFrame) -> DataFrame:
    return keep_rows(extracted, F.size("reasons") == 0).drop("reasons")


def rejected_orders(extracted: DataFrame) -> DataFrame:
    return keep_rows(extracted, F.size("reasons") > 0)


def flat_payloads(raw: DataFrame) -> DataFrame:
    """Raw events whose payload is an object without an ``order`` member,
    with the payload parsed once into a variant."""
    staged = raw.select(*[c for c in raw.columns if c != "payload"], payload_variant(raw).alias("payload"))
    v = F.col("payload")
    return keep_rows(staged, J.is_object(v) & J.member(v, "$.order").isNull())
