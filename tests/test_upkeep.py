"""Tracing, repairing and compacting typed orders, against plain Python over the stored tables."""

import json
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from orderflow.plans import upkeep
from orderflow.schemas import TYPED_ORDERS
from orderflow.sources import layers as L
from orderflow.sources import orders_table as O
from orderflow.sources.tables import read_table

FIELDS = ["customer_id", "product_id", "quantity", "sold_at", "unit_price"]


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def whole_number(value):
    if isinstance(value, bool) or not isinstance(value, (int, float, str)):
        return None
    try:
        return int(Decimal(str(value).strip()).quantize(Decimal(1), ROUND_HALF_UP))
    except (InvalidOperation, ValueError):
        return None


def event_id(text):
    def refuse(_):
        raise ValueError
    try:
        event = json.loads(text.decode() if isinstance(text, (bytes, bytearray)) else text, parse_constant=refuse)
    except (ValueError, AttributeError, TypeError):
        return None
    if not isinstance(event, dict):
        return None
    order = event.get("order", event)
    return whole_number(order.get("id")) if isinstance(order, dict) else None


def traces_by_force(spark, path):
    rows = {name: read_table(spark, path, name).coalesce(1).collect() for name in ("seed_orders", "order_messages", "raw_order_events", "prod_orders")}
    messages = {(m["topic"], m["partition"], m["offset"]): m["value"] for m in rows["order_messages"]}
    ids = [[r["id"] for r in rows["seed_orders"]], list(map(event_id, messages.values())),
           [event_id(r["payload"]) for r in rows["raw_order_events"]], [r["order_id"] for r in rows["prod_orders"]]]
    counts = [Counter(i for i in found if i is not None) for found in ids]
    last, promoted = {r["id"]: r for r in rows["seed_orders"]}, defaultdict(list)
    for r in rows["prod_orders"]:
        promoted[r["order_id"]].append(r)
    found = {}
    for i in set().union(*counts):
        each = [c[i] for c in counts]
        stage = [s for s, n in zip(("exported", "sent", "landed", "promoted"), each) if n][-1]
        changed = [f for f in FIELDS if each[0] and each[3] and all(r[f] != last[i][f] for r in promoted[i])]
        found[i] = (*each, stage, changed)
    return found


def test_traces_equal_brute_force(spark, tables):
    found = {r["order_id"]: tuple(r)[1:] for r in upkeep.trace_orders(spark, tables).collect()}
    assert found == traces_by_force(spark, tables)


def test_repair_keeps_the_first_promotion_and_what_it_removes(spark, tables, scratch):
    before = Counter(map(tuple, read_table(spark, tables, "prod_orders").collect()))
    kept = list(map(tuple, upkeep.repair_orders(spark, tables, scratch).collect()))
    removed = O.read_removed_orders(spark, f"{scratch}/removed/orders").collect()
    assert Counter(kept) + Counter(tuple(r)[:-1] for r in removed) == before

    products, customers = ({r[0] for r in read_table(spark, tables, name).collect()} for name in ("seed_products", "seed_customers"))
    expected = {}
    for row in before:
        order_id, product, customer, quantity, price, sold_at, ingested_at = row
        place = [(v is None, v) for v in (ingested_at, sold_at, product, customer, quantity, price)]
        if product in products and customer in customers and (order_id not in expected or place < expected[order_id][0]):
            expected[order_id] = (place, row)
    assert sorted(kept, key=str) == sorted((row for _, row in expected.values()), key=str)
    assert all((r["reason"] == "unknown product") == (r["product_id"] not in products) for r in removed)

    assert sorted(map(tuple, upkeep.repair_orders(spark, tables, scratch).collect()), key=str) == sorted(kept, key=str)
    assert O.read_removed_orders(spark, f"{scratch}/removed/orders").count() == len(removed)


def test_interrupted_repair_is_finished_by_the_next(spark, sf0001, scratch, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(L, "swap_in", stop)
    with pytest.raises(RuntimeError):
        upkeep.repair_orders(spark, sf0001, scratch)
    monkeypatch.undo()
    kept = upkeep.repair_orders(spark, sf0001, scratch).count()
    removed = O.read_removed_orders(spark, f"{scratch}/removed/orders").count()
    assert kept + removed == read_table(spark, sf0001, "prod_orders").count() and removed


def files(path):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.startswith("part-"))


def test_compaction_changes_files_only(spark, sf0001, scratch):
    target = f"{scratch}/orders"
    orders = read_table(spark, sf0001, "prod_orders").withColumn("day", F.dayofmonth("ingested_at") % 12).cache()
    O.create_orders_table(spark, target, buckets=2)
    for day in range(12):
        L.write_table(orders.where(F.col("day") == day).select(*TYPED_ORDERS.fieldNames()), target, "append", O.KEY)
    before, rows = files(target), Counter(map(tuple, O.read_orders(spark, target).collect()))
    assert Counter(map(tuple, upkeep.compact_orders(spark, target).collect())) == rows
    after = files(target)
    assert len(after) <= 4 < len(before)
    assert O.compact_orders_table(spark, target) == 0 and files(target) == after
