"""Stored aggregates, the ordered CSV export and the topic's load, beyond what their SQL states."""

import datetime as dt
import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from orderflow.operators.baskets import bought_together
from orderflow.operators.fields import payload_fields
from orderflow.operators.forecast import demand_forecast
from orderflow.plans import dashboard, loading, marts, streams
from orderflow.schemas import SEED_ORDERS
from orderflow.sources.csv import csv_scan
from orderflow.sources.tables import read_table
from orderflow.streaming.topic_load import add_offsets

NAMES = ("prod_orders", "seed_products", "seed_customers")


def test_sales_mart_replaces_only_days_with_new_orders(spark, sf0001, scratch):
    path = f"{scratch}/marts/daily_sales"
    orders, *others = (read_table(spark, sf0001, name) for name in NAMES)
    cut = dt.datetime(2025, 7, 1)
    marts.refresh_sales_mart(spark, orders.where(F.col("ingested_at") < F.lit(cut)), *others, path)
    changed = lambda: {name: os.stat(f"{path}/{name}").st_mtime_ns for name in os.listdir(path) if name.startswith("order_date")}
    before = changed()
    found = marts.sales_mart(spark, sf0001, scratch)
    after = changed()
    assert 0 < sum(after[day] == before[day] for day in before) < len(before)
    by_day = found.groupBy("order_date").agg(F.sum("order_count"), F.sum("revenue")).collect()
    assert sorted(map(tuple, by_day)) == sorted(map(tuple, dashboard.daily_sales_history(spark, sf0001).collect()))
    fresh = marts.sales_mart(spark, sf0001, f"{scratch}/fresh")
    assert fresh.exceptAll(found).isEmpty() and found.exceptAll(fresh).isEmpty()


def test_reconciling_replaces_only_days_whose_orders_or_customers_changed(spark, sf0001, scratch):
    path = f"{scratch}/marts/daily_sales"
    orders, products, customers = (read_table(spark, sf0001, name) for name in NAMES)
    marts.refresh_sales_mart(spark, orders, products, customers, path)
    assert marts.reconcile_sales_mart(spark, orders, products, customers, path) == 0
    day = F.to_date("sold_at")
    gone, fewer = (r[0] for r in orders.groupBy(day).count().where("count > 1").orderBy("count", day).limit(2).collect())
    one = orders.where(day == F.lit(fewer)).agg(F.min("order_id")).first()[0]
    left = orders.where((day != F.lit(gone)) & ((day != F.lit(fewer)) | (F.col("order_id") != one)))
    someone = left.join(customers, "customer_id").agg(F.max("customer_id")).first()[0]
    moved = customers.withColumn("channel", F.when(F.col("customer_id") == someone, "by post").otherwise(F.col("channel")))  # a made-up correction
    days = {r[0] for r in left.where(F.col("customer_id") == someone).select(day).distinct().collect()} | {gone, fewer}
    assert marts.reconcile_sales_mart(spark, left, products, moved, path) == len(days)
    marts.refresh_sales_mart(spark, left, products, moved, f"{scratch}/fresh")
    found, fresh = marts.read_sales_mart(spark, path), marts.read_sales_mart(spark, f"{scratch}/fresh")
    assert fresh.exceptAll(found).isEmpty() and found.exceptAll(fresh).isEmpty()
    assert marts.reconcile_sales_mart(spark, left, products, moved, path) == 0
    assert marts.reconcile_sales_mart(spark, orders, products, customers, path) == len(days)
    assert not [name for name in os.listdir(f"{scratch}/marts") if "changes" in name]


def test_export_keeps_the_order_of_rows_in_any_time_zone(spark, sf0001, scratch):
    loading.orders_csv_round_trip(spark, sf0001, scratch)
    path = f"{scratch}/export/orders"
    lines = []
    for name in sorted(n for n in os.listdir(path) if n.endswith(".csv")):
        with open(f"{path}/{name}") as file:
            assert next(file).strip() == ",".join(SEED_ORDERS.fieldNames())
            lines += [int(line.split(",")[0]) for line in file]
    table = read_table(spark, sf0001, "seed_orders")
    assert lines == [r["id"] for r in table.coalesce(1).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back = csv_scan(spark, path, SEED_ORDERS)
        assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_offset_ranges_hold_what_was_added():
    draw = random.Random(3)
    seen, ranges = set(), [np.zeros(0, np.int64)] * 2
    for _ in range(60):
        offsets = np.array(draw.sample(range(200), draw.randint(1, 12)))
        new, *ranges = add_offsets(*ranges, offsets)
        assert new.tolist() == [o not in seen for o in offsets.tolist()]
        seen |= set(offsets.tolist())
        held = [o for a, b in zip(*map(np.ndarray.tolist, ranges)) for o in range(a, b + 1)]
        assert held == sorted(seen) and (ranges[0][1:] > ranges[1][:-1] + 1).all()


def test_topic_load_is_the_same_in_small_batches_and_after_a_restart(spark, sf0001, scratch):
    whole = sorted(map(tuple, streams.streaming_topic_load(spark, sf0001, f"{scratch}/whole").collect()))
    small = lambda: sorted(map(tuple, streams.streaming_topic_load(spark, sf0001, f"{scratch}/small", 200).collect()))
    assert small() == whole and small() == whole
    assert len([n for n in os.listdir(f"{scratch}/small/state/totals") if n.startswith("batch_id")]) > 2


def test_ingest_batches_are_bounded_by_messages(spark, sf0001, scratch):
    streams.ingest_events(spark, sf0001, scratch, messages_per_batch=200)
    counts = [r["processed"] for r in streams.ingest_metrics(spark, scratch).collect()]
    assert len(counts) > 2 and max(counts) <= 200
    assert sum(counts) == read_table(spark, sf0001, "order_messages").select("topic", "partition", "offset").distinct().count()


def test_forecast_is_no_worse_than_the_mean_and_sees_no_future(spark, sf001):
    orders, products = (read_table(spark, sf001, name) for name in NAMES[:2])
    as_of = dt.datetime(2025, 8, 4)
    rows = demand_forecast(orders, products, as_of).collect()
    sold, known = defaultdict(int), {r["product_id"] for r in products.collect()}
    for r in orders.where("quantity > 0").collect():
        sold[r["product_id"], (r["sold_at"] - dt.datetime(2024, 1, 1)).days // 7] += r["quantity"]
    assert {(r["product_id"], r["week_start"]): r["sold_units"] for r in rows} == {
        (p, (as_of + dt.timedelta(weeks=i)).date()): sold[p, 83 + i] for p in known for i in range(4)}
    mean = {p: sum(sold[p, week] for week in range(83)) / 83 for p in known}
    error = sum((r["expected_units"] - r["sold_units"]) ** 2 for r in rows)
    assert error <= 1.1 * sum((mean[r["product_id"]] - r["sold_units"]) ** 2 for r in rows)
    assert all(r["expected_units"] >= 0 for r in rows)
    past = demand_forecast(orders.where(F.col("sold_at") < F.lit(as_of)), products, as_of)
    expected = lambda found: {(r["product_id"], r["week_start"]): r["expected_units"] for r in found}
    assert expected(past.collect()) == expected(rows)
    assert len(demand_forecast(orders.limit(0), products, as_of).where("expected_units = 0").collect()) == len(rows)


def test_payload_fields(spark):
    day = dt.datetime(2025, 1, 1)
    payloads = ['{"a":1,"a":{"b":[{"c":1}],"A ":null}}', '{"a":{"b":"1"}}', "[1]", '{"a":NaN}', "", "{} x", '{"a":{"b":true}}']  # made up for the test
    raw = spark.createDataFrame([("e", "t", p, day + dt.timedelta(days=i) if i else None) for i, p in enumerate(payloads)],
                                "event_id string, event_type string, payload string, created_at timestamp_ntz")
    found = {(tuple(r["path"]), r["json_type"]): tuple(r)[2:] for r in payload_fields(raw).collect()}
    at = lambda i: day + dt.timedelta(days=i)
    assert found == {
        ((), "object"): (3, at(1), at(6)), ((), "array"): (1, at(2), at(2)), ((), "invalid"): (3, at(3), at(5)),
        (("a",), "object"): (3, at(1), at(6)), (("a", "b"), "array"): (1, None, None), (("a", "A "), "null"): (1, None, None),
        (("a", "b"), "string"): (1, at(1), at(1)), (("a", "b"), "boolean"): (1, at(6), at(6))}


def test_products_bought_together_in_blocks(spark):
    """Random orders, one customer with the whole catalogue, and rows without a customer or a known product."""
    draw = random.Random(5)
    bought = [(draw.randint(1, 40), draw.randint(1, 14)) for _ in range(200)] + [(99, p) for p in range(1, 12)]
    orders = spark.createDataFrame(bought + bought[:30] + [(None, 1), (3, None)], "customer_id long, product_id long")
    products = spark.createDataFrame([(p,) for p in range(1, 12)], "product_id long")
    buyers = {p: {c for c, q in bought if q == p} for p in range(1, 12)}
    expected = set()
    for one, here in buyers.items():
        others = [(-len(here & there) / len(here | there), other, len(here & there)) for other, there in buyers.items() if other != one]
        for rank, (share, other, common) in enumerate(sorted(o for o in others if o[2] >= 2)[:3], 1):
            expected.add((one, rank, other, common, -share))
    for block in (3, 500):
        found = list(map(tuple, bought_together(orders, products, partners=3, block=block).collect()))
        assert len(found) == len(expected) and set(found) == expected
    assert bought_together(orders.limit(0), products).isEmpty()
