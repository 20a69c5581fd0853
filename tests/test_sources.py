"""Table layouts, CSV seeds and saved reports."""

import datetime as dt
import json
import os
from decimal import Decimal

from orderflow.plans import upkeep
from orderflow.schemas import SALES, SEED_ORDERS, TYPED_ORDERS
from orderflow.sources import catalog
from orderflow.sources import layers as L
from orderflow.sources.csv import csv_export, csv_scan
from orderflow.sources.report import write_report
from orderflow.sources.tables import read_table


def test_setup_creates_what_is_absent_and_keeps_the_rest(spark, sf0001, scratch):
    listed = lambda: {(r["layer"], r["table_name"]): (r["column_names"], r["row_count"]) for r in upkeep.layer_setup(spark, sf0001, scratch).collect()}
    first = listed()
    assert set(first) == {("raw", "orders_events"), ("staging", "orders_stg"), ("prod", "customers"), ("prod", "inventory"),
                          ("prod", "orders"), ("prod", "sales")}
    assert first["raw", "orders_events"] == (["event_id", "event_type", "payload", "created_at"], read_table(spark, sf0001, "raw_order_events").count())
    assert first["prod", "orders"][1] == read_table(spark, sf0001, "prod_orders").count()
    assert first["prod", "sales"] == (SALES.fieldNames(), 0)
    customer = "1, 'Ann', 'ann@example.org', null, 'store', timestamp_ntz'2025-01-01', null"  # made up for the test
    prefix = os.path.basename(scratch).replace("-", "_") + "_"
    spark.sql(f"INSERT INTO `{prefix}prod`.customers VALUES ({customer})")
    assert listed() == first | {("prod", "customers"): (first["prod", "customers"][0], 1)}


def test_declared_columns_have_their_types(spark, scratch):
    catalog.create_layers(spark, scratch, "typed_")
    assert spark.table("typed_prod.orders").schema == TYPED_ORDERS
    assert dict(spark.table("typed_raw.orders_events").dtypes)["payload"] == "variant"


def test_csv_round_trip_keeps_times_and_money(spark, scratch):
    rows = [(1, 1000, 5, 2, Decimal("12.30"), dt.datetime(2024, 3, 5, 8, 15)),
            (None, 1001, None, 1, None, None)]
    df = spark.createDataFrame(rows, SEED_ORDERS)
    path = f"{scratch}/orders.csv"
    csv_export(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "2024-03-05T08:15:00.000000Z" in text and "12.30" in text
    back = csv_scan(spark, path, SEED_ORDERS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_report_file_is_named_by_run_time(spark, scratch):
    report = {"timestamp": "2025-09-15T01:02:03", "checks": {}, "summary": {}, "status": "PASS"}
    path = write_report(spark, report, scratch)
    assert path.endswith("validation_report_20250915_010203.json")
    assert json.loads(spark.read.text(path).first()[0])["status"] == "PASS"


def test_file_topic_keeps_keys_on_one_partition(spark, scratch):
    from orderflow.operators.events import encode_events
    from orderflow.sources.topic import publish_file_topic
    from orderflow.schemas import SEED_ORDERS as S
    rows = [(i % 5, 1000, 1, 1, Decimal("1.00"), dt.datetime(2024, 1, 1)) for i in range(60)]
    publish_file_topic(encode_events(spark.createDataFrame(rows, S)), f"{scratch}/topic")
    out = spark.read.parquet(f"{scratch}/topic").collect()
    parts, offsets = {}, set()
    for r in out:
        parts.setdefault(r["key"], set()).add(r["partition"])
        offsets.add((r["partition"], r["offset"]))
    assert len(out) == 60 and len(offsets) == 60 and all(len(p) == 1 for p in parts.values())


def test_raw_append_partitions_by_landing_date(spark, scratch):
    rows = [("e1", "order_created", "{}", dt.datetime(2025, 1, 1, 10)),
            ("e2", "order_created", "{}", dt.datetime(2025, 1, 2, 10))]
    df = spark.createDataFrame(rows, "event_id string, event_type string, payload string, created_at timestamp_ntz")
    L.raw_append(df, f"{scratch}/raw")
    L.raw_append(df.limit(1), f"{scratch}/raw")
    dates = sorted(d for d in os.listdir(f"{scratch}/raw") if d.startswith("landing_date="))
    assert dates == ["landing_date=2025-01-01", "landing_date=2025-01-02"]
    assert spark.read.parquet(f"{scratch}/raw").count() == 3


def test_csv_export_caps_rows_per_file(spark, scratch):
    rows = [(i, 1000, 5, 1, Decimal("1.00"), dt.datetime(2024, 1, 1)) for i in range(95)]
    path = f"{scratch}/orders.csv"
    csv_export(spark.createDataFrame(rows, SEED_ORDERS).repartition(7), path, rows_per_file=20)
    counts = [sum(1 for _ in open(os.path.join(path, f))) - 1 for f in os.listdir(path) if f.endswith(".csv")]
    assert sum(counts) == 95 and max(counts) <= 20 and len(counts) == 5
