"""Encoding, decoding and extraction of order events on small hand-built rows.

Every message and payload here is made up for the test, the deliberately
broken ones (truncated JSON, NaN, invalid UTF-8) included.
"""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderflow.functions import jsonpaths
from orderflow.functions.timefmt import utc_from_text
from orderflow.operators import events as E
from orderflow.schemas import SEED_ORDERS, TOPIC_MESSAGES
from orderflow.session import ensure_utc

GOOD = {"event_type": "order_created", "timestamp": "2024-03-05T08:15:01.000000+00:00",
        "order": {"id": 7, "product_id": 1001, "customer_id": 3, "quantity": 2,
                  "unit_price": 12.5, "sold_at": "2024-03-05T08:15:00.000000Z"}}


def message_frame(spark, values, keys=None):
    """Messages on partition 0 at offsets 0.. with the given raw values (bytes or None)."""
    keys = keys or [None] * len(values)
    rows = [(k, v, "order-events", 0, i, None, 0) for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def js(obj):
    return json.dumps(obj).encode()


def test_decode_accepts_objects_and_rejects_the_rest(spark):
    values = [
        js(GOOD),
        js({}),                                   # no type and no order
        js({"event_type": "order_created", "order": {"id": "DEMO-0007"}}),
        b'{"event_type": "order_created", "order": {"id": 1',  # truncated
        js([GOOD]),                               # an array
        b'{"order": {"unit_price": NaN}}',        # NaN is not JSON
        b"",
        b"\xc3\x28",                              # invalid UTF-8
        None,                                     # tombstone
        js("ping"),
        js({"event_type": None, "order": {"id": 5}}),
        js({"event_type": 5}),
        js({"event_type": " order_created "}),
    ]
    decoded = E.decode_messages(message_frame(spark, values)).orderBy("offset").collect()
    reasons = [r["reason"] for r in decoded]
    assert reasons == [None, None, None, "not_json", "not_object", "not_json", "not_json",
                       "not_json", "null_value", "not_object", None, None, None]
    types = {r["offset"]: r["event_type"] for r in decoded if r["reason"] is None}
    assert types == {0: "order_created", 1: "unknown", 2: "order_created", 10: "unknown",
                     11: "5", 12: " order_created "}
    ids = {r["event_id"] for r in decoded}
    assert len(ids) == len(values) and all(len(i) == 36 for i in ids)


def test_decode_adds_an_empty_order_when_absent(spark):
    decoded = E.raw_events(E.decode_messages(message_frame(spark, [js({}), js({"a": 1}), js(GOOD)])))
    payloads = {r["offset"]: json.loads(r["p"]) for r in
                decoded.select("offset", F.to_json("payload").alias("p")).collect()}
    assert payloads[0] == {"order": {}}
    assert payloads[1] == {"a": 1, "order": {}}
    assert payloads[2]["order"]["id"] == 7


def test_event_id_is_stable_across_runs(spark):
    msgs = message_frame(spark, [js(GOOD), js(GOOD)])
    a = [r["event_id"] for r in E.decode_messages(msgs).orderBy("offset").collect()]
    b = [r["event_id"] for r in E.decode_messages(msgs).orderBy("offset").collect()]
    assert a == b and a[0] != a[1]


def test_accepted_plus_rejected_equals_distinct_messages(spark):
    values = [js(GOOD), b"nope", None, js(GOOD)]
    msgs = message_frame(spark, values)
    msgs = msgs.unionByName(msgs.filter("offset = 0"))  # a copy of one message, as in a dump
    decoded = E.decode_messages(E.distinct_messages(msgs))
    assert E.raw_events(decoded).count() + E.message_rejects(decoded).count() == 4


def test_envelope_check_reports_kinds(spark):
    values = [js(GOOD), js({"event_type": 1, "order": [1], "timestamp": 2}),
              js({"order": {}}), b"[1]", None]
    rows = E.envelope_check(message_frame(spark, values)).orderBy("offset").collect()
    assert [r["failures"] for r in rows] == [
        [], ["event_type", "order", "timestamp"], ["event_type", "timestamp"],
        ["not_object"], ["not_object"]]
    assert [r["ok"] for r in rows] == [True, False, False, False, False]


def raw_frame(spark, payloads):
    rows = [(f"e{i}", "order_created", p, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "event_id string, event_type string, payload string, created_at timestamp_ntz")


def test_extract_converts_and_names_failures(spark):
    order = dict(GOOD["order"])
    cases = [
        {"order": order},
        {"order": {**order, "unit_price": -0.004, "quantity": 2.5, "id": "42"}},
        {"order": {**order, "unit_price": 123456789.0}},
        {"order": {**order, "sold_at": "2024-03-05T10:15:00+02:00"}},
        {"order": {**order, "sold_at": "2024-03-05 08:15:00"}},
        {"order": {**order, "sold_at": "not-a-date", "id": "DEMO-0042", "customer_id": None}},
        {"order": {**order, "unit_price": "12.345"}},
        {"id": 7},                       # a bare order: nothing under $.order
        {},
    ]
    out = E.extract_orders(raw_frame(spark, [json.dumps(c) for c in cases])).orderBy("event_id").collect()
    by_id = {r["event_id"]: r for r in out}
    assert by_id["e0"]["reasons"] == [] and by_id["e0"]["unit_price"] == Decimal("12.50")
    assert by_id["e1"]["reasons"] == [] and by_id["e1"]["unit_price"] == Decimal("0.00")
    assert by_id["e1"]["quantity"] == 3 and by_id["e1"]["order_id"] == 42
    assert by_id["e2"]["reasons"] == ["unit_price:invalid"]
    assert str(by_id["e3"]["sold_at"]) == "2024-03-05 08:15:00"
    assert str(by_id["e4"]["sold_at"]) == "2024-03-05 08:15:00"
    assert by_id["e5"]["reasons"] == ["customer_id:missing", "order_id:invalid", "sold_at:invalid"]
    assert by_id["e6"]["unit_price"] == Decimal("12.35")
    six_missing = sorted(f"{f}:missing" for f in E.TYPED_FIELDS)
    assert by_id["e7"]["reasons"] == six_missing and by_id["e8"]["reasons"] == six_missing


def test_flat_payloads_read_from_the_root(spark):
    raw = raw_frame(spark, [json.dumps(GOOD["order"]), json.dumps(GOOD), "{}"])
    flat = E.flat_payloads(raw)
    assert sorted(r["event_id"] for r in flat.collect()) == ["e0", "e2"]
    out = {r["event_id"]: r for r in E.extract_orders(flat, root="$").collect()}
    assert out["e0"]["reasons"] == [] and out["e0"]["order_id"] == 7
    assert len(out["e2"]["reasons"]) == 6


def test_encode_round_trips_the_order(spark):
    rows = [(7, 1001, 3, 2, Decimal("12.50"), None), (None, None, None, 1, None, None)]
    orders = spark.createDataFrame(rows, SEED_ORDERS)
    encoded = E.encode_events(orders).collect()
    first = json.loads(encoded[0]["value"].decode())
    assert encoded[0]["key"] == b"7" and first["event_type"] == "order_created"
    assert first["order"] == {"id": 7, "product_id": 1001, "customer_id": 3, "quantity": 2,
                              "unit_price": 12.5, "sold_at": None}
    second = json.loads(encoded[1]["value"].decode())
    assert encoded[1]["key"] is None and second["order"]["id"] is None and "unit_price" in second["order"]
    assert first["timestamp"].endswith("+00:00")


def test_booleans_and_objects_are_not_numbers(spark):
    payload = json.dumps({"order": {**GOOD["order"], "quantity": True, "unit_price": {"v": 1}}})
    out = E.extract_orders(raw_frame(spark, [payload])).first()
    assert out["reasons"] == ["quantity:invalid", "unit_price:invalid"]


def test_only_objects_count_as_objects(spark):
    from orderflow.functions import jsonpaths as J
    df = spark.createDataFrame([('{"a": {}}',), ('{"a": null}',), ('{"a": [1]}',), ('{"a": "x"}',), ('{}',)], "t string")
    got = [r[0] for r in df.select(J.is_object(J.member(J.parse("t"), "$.a"))).collect()]
    assert got == [True, False, False, False, False]


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), (' {"a":1} ', True), ('{"a":1}{"b":2}', False), ('{"a":1} trailing', False), ('{"a":1}]', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}, 2', False), ("", False), ("[1]", True), ('{"a":1}],["b"', False), ("null", True)])
def test_text_after_the_json_value_is_refused(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(jsonpaths.parse("t").isNotNull()).first()
    assert row[0] is whole


@pytest.mark.parametrize("text, valid", [
    ("12:34:56", False), ("T10:00", False), ("2024-03-05T08:15:00Z", True), ("2024-03-05 08:15:00", True), ("not-a-date", False)])
def test_times_need_a_date(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(utc_from_text(F.col("t")).isNotNull()).first()
    assert row[0] is valid


def test_a_repeated_member_name_takes_its_last_value(spark):
    ensure_utc(spark)
    value = b'{"event_type":"a","event_type":"b","timestamp":"t","order":{"id":1,"id":2}}'  # made up for the test
    messages = spark.createDataFrame([(None, value, "t", 0, 0, None, 0)], TOPIC_MESSAGES)
    decoded = E.decode_messages(messages)
    assert E.message_rejects(decoded).isEmpty() and E.envelope_check(messages).first()["ok"]
    assert E.raw_events(decoded).first()["event_type"] == "b"
    assert E.extract_orders(E.raw_events(decoded)).first()["order_id"] == 2
