"""Every status of every check, on small tables the tests write.

The events, orders and runs are made up for the test.
"""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from orderflow.operators import quality as Q
from orderflow.plans import checks
from orderflow.schemas import RAW_EVENTS, RUNS, TYPED_ORDERS


def write_tables(spark, folder, raw=(), prod=(), runs=()):
    spark.createDataFrame(list(raw), RAW_EVENTS).write.mode("overwrite").parquet(f"{folder}/raw_order_events.parquet")
    spark.createDataFrame(list(prod), TYPED_ORDERS).write.mode("overwrite").parquet(f"{folder}/prod_orders.parquet")
    spark.createDataFrame(list(runs), RUNS).write.mode("overwrite").parquet(f"{folder}/task_history.parquet")
    return folder


T0 = dt.datetime(2025, 9, 14, 23, 30)
GOOD = json.dumps({"order": {"id": 1, "product_id": 1000, "unit_price": 5}})


def test_empty_tables(spark, scratch):
    folder = write_tables(spark, scratch)
    assert checks.check_counts(spark, folder).first()["status"] == "PASS"
    assert checks.check_duplicates(spark, folder).first()["status"] == "PASS"
    assert checks.check_quality(spark, folder).first()["status"] == "PASS"
    assert checks.check_activity(spark, folder).first()["status"] == "WARN"
    assert checks.check_run_status(spark, folder).first()["status"] == "ERROR"
    assert checks.ingestion_summary(spark, folder).first()["total_revenue"] == Decimal("0.00")
    from orderflow.plans import dashboard
    assert dashboard.dashboard_kpis(spark, folder).first()["total_revenue"] is None
    report = checks.build_report(spark, folder)
    assert report["status"] == "FAIL"
    assert checks.latest_run(spark, folder).count() == 0


def test_sound_tables_without_recent_events_pass_with_a_warning(spark, scratch):
    old = dt.datetime(2025, 9, 1)
    folder = write_tables(
        spark, scratch,
        raw=[("e1", "order_created", GOOD, old)],
        prod=[(1, 1000, 5, 1, Decimal("5.00"), old, old)],
        runs=[("INGEST_ORDERS_TASK", "SUCCEEDED", old, old, None)])
    report = checks.build_report(spark, folder)
    statuses = {k: v["status"] for k, v in report["checks"].items()}
    assert statuses["recent_activity"] == "WARN" and report["status"] == "PASS"


def test_failures(spark, scratch):
    bad = json.dumps({"order": {"id": None, "unit_price": -1}})
    folder = write_tables(
        spark, scratch,
        raw=[("e1", "order_created", bad, T0), ("e1", "order_created", GOOD, T0)],
        prod=[(1, 1000, 5, 1, Decimal("5.00"), T0, T0)] * 3,
        runs=[("INGEST_ORDERS_TASK", "SUCCEEDED", T0, T0, None),
              ("INGEST_ORDERS_TASK", "EXECUTING", T0 + dt.timedelta(minutes=1), None, None),
              ("ingest_orders_task", "SUCCEEDED", T0 + dt.timedelta(minutes=2), None, None)])
    counts = checks.check_counts(spark, folder).first()
    assert (counts["raw_count"], counts["prod_count"], counts["difference"], counts["status"]) == (2, 3, -1, "FAIL")
    dup = checks.check_duplicates(spark, folder).first()
    assert (dup["raw_duplicates"], dup["prod_duplicates"], dup["status"]) == (1, 1, "FAIL")
    quality = checks.check_quality(spark, folder).first()
    assert (quality["null_order_id"], quality["null_product_id"], quality["negative_unit_price"],
            quality["total_issues"], quality["status"]) == (1, 1, 1, 3, "FAIL")
    assert checks.check_activity(spark, folder).first()["status"] == "PASS"
    run = checks.check_run_status(spark, folder).first()
    assert run["task_state"] == "EXECUTING" and run["status"] == "FAIL"
    backlog = checks.check_backlog(spark, folder).first()
    assert backlog["status"] == "PASS"


def test_backlog_warns(spark, scratch):
    folder = write_tables(spark, scratch, prod=[(1, 1000, 5, 1, Decimal("5.00"), T0, T0)])
    assert checks.check_backlog(spark, folder).first()["status"] == "WARN"


def test_unreadable_tables_give_error_rows(spark, scratch):
    missing = f"{scratch}/nothing-here"
    for fn in (checks.check_counts, checks.check_duplicates, checks.check_quality,
               checks.check_activity, checks.check_run_status, checks.check_backlog):
        row = fn(spark, missing).first()
        assert row["status"] == "ERROR"
        assert all(v is None for k, v in row.asDict().items() if k != "status")
    rows = {r["check_name"]: r["status"] for r in checks.validation_report(spark, missing, out_dir=scratch).collect()}
    assert rows["overall"] == "FAIL" and set(rows.values()) == {"ERROR", "FAIL"}


def test_latest_run_tie_breaks(spark):
    t = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame([
        ("INGEST_ORDERS_TASK", "SUCCEEDED", t, t, None),
        ("INGEST_ORDERS_TASK", "FAILED", t, t, "boom"),
        ("INGEST_ORDERS_TASK", "EXECUTING", t, None, None),
    ], RUNS)
    assert Q.latest_run(runs, "INGEST_ORDERS_TASK").first()["task_state"] == "EXECUTING"
    runs = runs.filter("completed_time is not null")
    assert Q.latest_run(runs, "INGEST_ORDERS_TASK").first()["task_state"] == "FAILED"


def test_a_key_seen_three_times_counts_once(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k long")
    out = Q.duplicate_key_count([("t", df, "k")]).first()
    assert out["duplicate_keys"] == 1


@pytest.mark.parametrize("price,negative", [("-1.00", True), ("-0.004", False), ("-0.005", True),
                                            ("123456789.0", False), ('"-2"', True)])
def test_negative_price_rule(spark, price, negative):
    raw = spark.createDataFrame([("e", "t", '{"order": {"unit_price": %s}}' % price, None)], RAW_EVENTS)
    assert Q.payload_issue_counts(raw).first()["negative_unit_price"] == int(negative)


def test_report_is_saved_as_json(spark, scratch):
    folder = write_tables(spark, scratch, raw=[("e1", "order_created", GOOD, T0)],
                          prod=[(1, 1000, 5, 1, Decimal("5.00"), T0, T0)],
                          runs=[("INGEST_ORDERS_TASK", "SUCCEEDED", T0, T0, None)])
    out = checks.report_write(spark, folder, out_dir=f"{scratch}/reports").first()
    assert out["status"] == "PASS"
    assert set(json.loads(out["checks"])) == {"raw_vs_prod_counts", "duplicates", "data_quality",
                                              "recent_activity", "task_status"}
    assert json.loads(out["summary"])["prod_orders"] == 1


def test_a_damaged_file_gives_an_error_row(spark, scratch, sf0001):
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    for name in ("raw_order_events", "prod_orders", "task_history"):
        with open(f"{sf0001}/{name}.parquet", "rb") as source, open(f"{folder}/{name}.parquet", "wb") as copy:
            content = source.read()
            damage = b"\0" * (len(content) // 2)  # made up: the first half is overwritten, the footer stays
            copy.write(content[:4] + damage + content[4 + len(damage):])
    for check in (checks.check_counts, checks.check_duplicates, checks.check_quality, checks.check_run_status):
        rows = check(spark, folder).collect()
        assert len(rows) == 1
        if check is not checks.check_counts:  # counts come from the footer alone
            assert rows[0]["status"] == "ERROR" and set(rows[0][:-1]) == {None}
