"""Streaming jobs: restarts on one checkpoint, stream equals batch, retries.

The orders, events and messages are made up for the test.
"""

import datetime as dt
import json
import os
from decimal import Decimal

from orderflow.operators import analytics as A
from orderflow.operators import quality as Q
from orderflow.plans import streams
from orderflow.schemas import RAW_EVENTS, SEED_ORDERS, TOPIC_MESSAGES, TYPED_ORDERS
from orderflow.sources.orders_table import create_orders_table, read_orders
from orderflow.sources.topic import read_topic_batch, read_topic_files
from orderflow.streaming import aggregates as G
from orderflow.streaming import runner
from orderflow.streaming.ingest import read_landed_events, read_landed_rejects
from orderflow.streaming.promote import PromotionPaths, start_promotion
from orderflow.streaming.replay import ReplayPaths, start_replay

T0 = dt.datetime(2025, 1, 1)


def typed_rows(start, n, hot_every=3):
    """Typed orders; every ``hot_every``-th one is for the hot customer 1."""
    return [(i, 1000 + i % 4, 1 if i % hot_every == 0 else i, 1 + i % 3, Decimal("2.50"),
             T0 + dt.timedelta(days=i % 5, hours=i), T0 + dt.timedelta(minutes=i // 2)) for i in range(start, start + n)]


def add_file(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_orders_survive_a_restart_without_double_counting(spark, scratch):
    src = f"{scratch}/in"
    paths = G.AggregatePaths(result=f"{scratch}/result", checkpoint=f"{scratch}/ck")
    add_file(spark, src, typed_rows(0, 30), TYPED_ORDERS, "a")

    def run():
        stream = spark.readStream.schema(TYPED_ORDERS).parquet(f"{src}/*")
        runner.run(G.start_complete_aggregate(G.daily_state(stream), paths))

    run()
    add_file(spark, src, typed_rows(30, 20), TYPED_ORDERS, "b")
    run()
    run()  # nothing new: no batch, same result
    batch = A.daily_orders(spark.read.schema(TYPED_ORDERS).parquet(f"{src}/*"))
    assert sorted_rows(spark.read.parquet(paths.result)) == sorted_rows(batch)


def test_running_kpis_count_ids_once_across_batches(spark, scratch):
    src = f"{scratch}/in"
    paths = G.KpiPaths(result=f"{scratch}/kpis", history=f"{scratch}/hist", checkpoint=f"{scratch}/ck")
    G.write_empty_kpis(spark, paths.result)
    assert spark.read.parquet(paths.result).first()["total_revenue"] is None
    add_file(spark, src, typed_rows(0, 12), TYPED_ORDERS, "a")
    stream = lambda: spark.readStream.schema(TYPED_ORDERS).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    runner.run(G.start_running_kpis(spark, stream(), paths))
    add_file(spark, src, typed_rows(6, 12), TYPED_ORDERS, "b")   # repeats ids of the first file
    add_file(spark, src, typed_rows(40, 3), TYPED_ORDERS, "c")
    runner.run(G.start_running_kpis(spark, stream(), paths))
    expected = A.kpis(spark.read.schema(TYPED_ORDERS).parquet(f"{src}/*")).first()
    assert tuple(spark.read.parquet(paths.result).first()) == tuple(expected)


def test_payload_issues_stream_equals_batch(spark, scratch):
    src = f"{scratch}/in"
    rows = [(f"e{i}", "order_created",
             json.dumps({"order": {"id": None if i % 4 == 0 else i, "unit_price": -1 if i % 5 == 0 else 3}}), T0)
            for i in range(30)]
    add_file(spark, src, rows[:10], RAW_EVENTS, "a")
    add_file(spark, src, rows[10:], RAW_EVENTS, "b")
    paths = G.AggregatePaths(result=f"{scratch}/result", checkpoint=f"{scratch}/ck")
    stream = spark.readStream.schema(RAW_EVENTS).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    runner.run(G.start_complete_aggregate(G.issue_state(stream), paths, Q.issues_as_rows))
    batch = Q.payload_issues(spark.read.schema(RAW_EVENTS).parquet(f"{src}/*"))
    assert sorted_rows(spark.read.parquet(paths.result)) == sorted_rows(batch)


def raw_row(eid, order_id, created, qty=1):
    payload = {"order": {"id": order_id, "product_id": 1000, "customer_id": 5, "quantity": qty,
                         "unit_price": 4.5, "sold_at": "2025-01-01T00:00:00Z"}}
    return (eid, "order_created", json.dumps(payload), created)


def test_promotion_inserts_once_across_restarts_and_retries(spark, scratch):
    src = f"{scratch}/raw"
    paths = PromotionPaths(target=f"{scratch}/orders", rejects=f"{scratch}/rej", runs=f"{scratch}/runs",
                           metrics=f"{scratch}/metrics", checkpoint=f"{scratch}/ck")
    existing = spark.createDataFrame([(1, 1000, 5, 9, Decimal("1.00"), T0, T0)], TYPED_ORDERS)
    create_orders_table(spark, paths.target, existing, buckets=4)
    add_file(spark, src, [raw_row("b", 2, T0), raw_row("a", 2, T0, qty=2), raw_row("c", 1, T0),
                          ("d", "unknown", "{}", T0)], RAW_EVENTS, "f1")

    def run():
        stream = spark.readStream.schema(RAW_EVENTS).parquet(f"{src}/*")
        runner.run(start_promotion(spark, stream, paths))

    run()
    first = {r["order_id"]: r for r in read_orders(spark, paths.target).collect()}
    assert set(first) == {1, 2} and first[1]["quantity"] == 9 and first[2]["quantity"] == 2  # "a" < "b"
    run()  # no new files: no batch, no run row
    assert spark.read.parquet(paths.runs).count() == 1
    add_file(spark, src, [raw_row("e", 2, T0), raw_row("f", 3, T0)], RAW_EVENTS, "f2")
    run()
    after = sorted(r["order_id"] for r in read_orders(spark, paths.target).collect())
    assert after == [1, 2, 3]
    # A retried batch finds its own inserts and adds nothing.
    from orderflow.streaming.promote import promote_batch
    promote_batch(spark, spark.read.schema(RAW_EVENTS).parquet(f"{src}/f2"), 1, paths)
    assert sorted(r["order_id"] for r in read_orders(spark, paths.target).collect()) == [1, 2, 3]
    assert spark.read.parquet(paths.runs).count() == 2  # the retried batch keeps one row
    rejects = spark.read.parquet(paths.rejects).collect()
    assert [r["event_id"] for r in rejects] == ["d"]
    assert {r["state"] for r in spark.read.parquet(paths.runs).collect()} == {"SUCCEEDED"}


def test_upsert_promotion_is_idempotent(spark, scratch):
    src = f"{scratch}/raw"
    paths = PromotionPaths(target=f"{scratch}/orders", rejects=f"{scratch}/rej", runs=f"{scratch}/runs",
                           metrics=f"{scratch}/metrics", checkpoint=f"{scratch}/ck")
    existing = spark.createDataFrame([(1, 1000, 5, 9, Decimal("1.00"), T0, T0)] * 2, TYPED_ORDERS)
    create_orders_table(spark, paths.target, existing, buckets=4)
    late = T0 + dt.timedelta(hours=1)
    add_file(spark, src, [raw_row("a", 1, T0, qty=2), raw_row("b", 1, late, qty=3), raw_row("c", 4, T0)],
             RAW_EVENTS, "f1")
    from orderflow.streaming.promote import promote_batch
    batch = spark.read.schema(RAW_EVENTS).parquet(f"{src}/f1")
    promote_batch(spark, batch, 0, paths, mode="upsert")
    once = sorted((r["order_id"], r["quantity"]) for r in read_orders(spark, paths.target).collect())
    promote_batch(spark, batch, 0, paths, mode="upsert")
    twice = sorted((r["order_id"], r["quantity"]) for r in read_orders(spark, paths.target).collect())
    assert once == twice == [(1, 3), (1, 3), (4, 1)]


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    src = f"{scratch}/topic"
    good = json.dumps({"event_type": "order_created", "timestamp": "t", "order": {"id": 1}}).encode()
    msgs = [(b"1", good, "order-events", 0, i, T0, 0) for i in range(5)] + \
           [(None, b"[1]", "order-events", 1, 0, T0, 0)]
    add_file(spark, src, msgs, TOPIC_MESSAGES, "a")
    root = f"{scratch}/run"
    topic = lambda: spark.readStream.schema(TOPIC_MESSAGES).parquet(f"{src}/*")
    streams.run_ingest(spark, topic(), root)
    more = [(b"1", good, "order-events", 0, i, T0, 0) for i in range(5, 8)] + [msgs[0]]  # a copy of offset 0
    add_file(spark, src, more, TOPIC_MESSAGES, "b")
    streams.run_ingest(spark, topic(), root)
    raw = read_landed_events(spark, streams.landing_path(root))
    assert sorted(r["offset"] for r in raw.collect()) == list(range(8))
    assert read_landed_rejects(spark, streams.landing_path(root)).count() == 1


def test_replay_publishes_bounded_keyed_batches(spark, scratch):
    rows = [(i % 7 if i % 11 else None, 1000, 5, 1, Decimal("3.10"), T0 + dt.timedelta(seconds=i))
            for i in range(25)]
    add_file(spark, scratch, rows, SEED_ORDERS, "seed_orders.parquet")
    topic = streams.replay_orders(spark, scratch, root=f"{scratch}/run", rows_per_trigger=10).collect()
    assert len(topic) == 25
    parts = {}
    for r in topic:
        parts.setdefault(r["key"], set()).add(r["partition"])
        order = json.loads(r["value"].decode())["order"]
        assert (str(order["id"]).encode() if order["id"] is not None else None) == r["key"]
        assert order["sold_at"].endswith("Z") and order["unit_price"] == 3.1
    assert all(len(p) == 1 for p in parts.values()) and all(0 <= r["partition"] < 3 for r in topic)
    batches = spark.read.parquet(f"{scratch}/run/topic/order_events").groupBy("batch_id").count().collect()
    assert max(b["count"] for b in batches) <= 10


def test_stream_metrics_reports_counts(spark, sf001):
    rows = streams.stream_metrics(spark, sf001).collect()
    ingest = [r for r in rows if r["query"] == "ingest_events"]
    promo = [r for r in rows if r["query"] == "promote_orders"]
    messages = spark.read.parquet(f"{sf001}/order_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    assert sum(r["processed"] for r in ingest) == messages.count()
    assert sum(r["processed"] for r in promo) == spark.read.parquet(f"{sf001}/raw_order_events.parquet").count()
    assert all(r["accepted"] + r["rejected"] == r["processed"] for r in rows)


def test_replay_restart_resumes_after_published_rows(spark, scratch):
    rows = [(i, 1000, 5, 1, Decimal("1.00"), T0) for i in range(1, 31)]
    add_file(spark, scratch, rows, SEED_ORDERS, "seed_orders.parquet")
    root = f"{scratch}/run"
    first = streams.replay_orders(spark, scratch, root=root, rows_per_trigger=10).count()
    again = streams.replay_orders(spark, scratch, root=root, rows_per_trigger=10).count()
    assert first == again == 30


def test_processing_time_run_stops_after_idle_window(spark, scratch):
    import time
    src = f"{scratch}/topic"
    good = json.dumps({"event_type": "order_created", "timestamp": "t", "order": {"id": 1}}).encode()
    add_file(spark, src, [(b"1", good, "order-events", 0, i, T0, 0) for i in range(3)], TOPIC_MESSAGES, "a")
    trigger = runner.every("1 second", idle_stop_seconds=2)
    started = time.monotonic()
    streams.run_ingest(spark, spark.readStream.schema(TOPIC_MESSAGES).parquet(f"{src}/*"),
                       f"{scratch}/run", trigger=trigger)
    assert time.monotonic() - started < 60
    assert read_landed_events(spark, streams.landing_path(f"{scratch}/run")).count() == 3
    assert not any(q.isActive for q in spark.streams.active if q.name and q.name.startswith("ingest_events"))


def test_running_kpis_with_a_batch_of_only_known_ids(spark, scratch):
    src = f"{scratch}/in"
    paths = G.KpiPaths(result=f"{scratch}/kpis", history=f"{scratch}/hist", checkpoint=f"{scratch}/ck")
    add_file(spark, src, typed_rows(0, 9), TYPED_ORDERS, "a")
    stream = lambda: spark.readStream.schema(TYPED_ORDERS).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    runner.run(G.start_running_kpis(spark, stream(), paths))
    add_file(spark, src, typed_rows(0, 9), TYPED_ORDERS, "b")   # the same orders again: no new ids
    runner.run(G.start_running_kpis(spark, stream(), paths))
    expected = A.kpis(spark.read.schema(TYPED_ORDERS).parquet(f"{src}/*")).first()
    assert tuple(spark.read.parquet(paths.result).first()) == tuple(expected)


def test_a_repeated_batch_counts_ids_and_orders_once(spark, scratch):
    """A batch that wrote its figures but was not committed runs again after a restart."""
    src = f"{scratch}/in"
    paths = G.KpiPaths(result=f"{scratch}/kpis", history=f"{scratch}/hist", checkpoint=f"{scratch}/ck")
    stream = lambda: spark.readStream.schema(TYPED_ORDERS).parquet(f"{src}/*")
    for name, first in (("a", 0), ("b", 5)):
        add_file(spark, src, typed_rows(first, 9), TYPED_ORDERS, name)
        runner.run(G.start_running_kpis(spark, stream(), paths))
    before = tuple(spark.read.parquet(paths.result).first())
    for name in ("1", ".1.crc"):
        os.remove(f"{paths.checkpoint}/commits/{name}")
    runner.run(G.start_running_kpis(spark, stream(), paths))
    expected = A.kpis(spark.read.schema(TYPED_ORDERS).parquet(f"{src}/*")).first()
    assert tuple(spark.read.parquet(paths.result).first()) == before == tuple(expected)


def test_state_partitions_size_a_new_query_only(spark, scratch):
    src = f"{scratch}/in"
    add_file(spark, src, typed_rows(0, 20), TYPED_ORDERS, "a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    paths = G.AggregatePaths(result=f"{scratch}/result", checkpoint=f"{scratch}/ck")
    stream = spark.readStream.schema(TYPED_ORDERS).parquet(f"{src}/*")
    query = G.start_complete_aggregate(G.daily_state(stream), paths, state_partitions=3)
    runner.run(query)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    import os
    state_dirs = [d for d in os.listdir(f"{scratch}/ck/state/0") if d.isdigit()]
    assert len(state_dirs) == 3
    batch = A.daily_orders(spark.read.schema(TYPED_ORDERS).parquet(f"{src}/*"))
    assert sorted_rows(spark.read.parquet(paths.result)) == sorted_rows(batch)


def test_promotion_on_a_processing_time_trigger(spark, sf0001, scratch):
    out = streams.promote_orders(spark, sf0001, root=scratch, buckets=4,
                                 trigger=runner.every("1 second", idle_stop_seconds=2))
    on_demand = streams.promote_orders(spark, sf0001, root=f"{scratch}/again", buckets=4)
    cols = ["order_id", "product_id", "customer_id", "quantity", "unit_price", "sold_at"]
    assert sorted_rows(out.select(cols)) == sorted_rows(on_demand.select(cols))
    assert spark.read.parquet(f"{scratch}/prod/runs").count() >= 1


def test_every_batch_is_recorded_beyond_what_spark_remembers(spark, scratch, sf0001):
    messages = spark.read.parquet(f"{sf0001}/order_messages.parquet").limit(12).repartition(12)
    messages.write.parquet(f"{scratch}/topic")
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        streams.run_ingest(spark, read_topic_files(spark, f"{scratch}/topic", 1), scratch)
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    files = len([f for f in os.listdir(f"{scratch}/topic") if f.endswith(".parquet")])
    metrics = streams.ingest_metrics(spark, scratch).collect()
    assert len(metrics) == files > 3 and sum(r["processed"] for r in metrics) == 12


def test_replay_publishes_side_by_side(spark, scratch):
    orders = spark.createDataFrame([(i, 1000, 5, 1, Decimal("1.00"), T0) for i in range(60)], SEED_ORDERS)
    paths = ReplayPaths(export=f"{scratch}/export", topic=f"{scratch}/topic", checkpoint=f"{scratch}/checkpoint")
    queries = start_replay(spark, orders, paths, rows_per_trigger=10)
    runner.run_together(queries)
    topic = read_topic_batch(spark, paths.topic)
    assert len(queries) > 1 and topic.count() == topic.select("offset").distinct().count() == topic.select("key").distinct().count() == 60


def test_replay_of_no_orders_is_an_empty_topic(spark, scratch):
    add_file(spark, scratch, [], SEED_ORDERS, "seed_orders.parquet")
    assert streams.replay_orders(spark, scratch, root=f"{scratch}/run").count() == 0
