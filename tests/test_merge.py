"""One row per key, inserts of unseen keys and upserts, against brute force."""

import datetime as dt
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderflow.operators.merge import earliest_per_key, latest_per_key, new_keys_only, upsert
from orderflow.plans import loading
from orderflow.schemas import SALES, SEED_ORDERS, TYPED_ORDERS
from orderflow.sources import layers as L
from orderflow.sources.orders_table import create_orders_table, insert_new_orders, read_orders, upsert_orders


def test_one_per_key_handles_a_hot_key(spark):
    # key 1 holds most rows, as a hot order id does
    rows = [(1, i, f"v{i}") for i in range(500)] + [(2, 5, "a"), (2, 3, "b"), (None, 0, "x")]
    df = spark.createDataFrame(rows, "k long, pos long, v string").repartition(4)
    first = {r["k"]: r["v"] for r in earliest_per_key(df, "k", ["pos"]).collect()}
    last = {r["k"]: r["v"] for r in latest_per_key(df, "k", ["pos"]).collect()}
    assert first == {1: "v0", 2: "b"} and last == {1: "v499", 2: "a"}


def test_earliest_puts_null_order_values_last(spark):
    df = spark.createDataFrame([(1, None, "n"), (1, 5, "five")], "k long, t long, v string")
    assert earliest_per_key(df, "k", ["t"]).first()["v"] == "five"


def test_a_large_target_is_not_shuffled_for_a_few_new_keys(spark):
    found = new_keys_only(spark.range(9_999_998, 10_000_003), spark.range(10_000_000), "id")
    assert sorted(r["id"] for r in found.collect()) == [10_000_000, 10_000_001, 10_000_002]
    assert "LeftSemi, BuildRight" in found._jdf.queryExecution().executedPlan().toString()


def test_new_keys_only(spark):
    src = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    tgt = spark.createDataFrame([(2,), (None,)], "k long")
    assert sorted((r["k"] for r in new_keys_only(src, tgt, "k").collect()), key=str) == [1, None]


def test_upsert_replaces_all_matches_and_keeps_the_rest(spark):
    target = spark.createDataFrame(
        [(1, "old", 10), (1, "old", 10), (2, "keep", 20), (None, "nokey", 30)],
        "k long, v string, stamp long")
    source = spark.createDataFrame([(1, None), (3, "new")], "k long, v string")
    out = upsert(target, source, "k", on_insert={"stamp": F.lit(99).cast("long")})
    got = sorted(out.collect(), key=lambda r: (r["k"] is None, r["k"] or 0, r["v"] or ""))
    assert [tuple(r) for r in got] == [(1, None, 10), (1, None, 10), (2, "keep", 20), (3, "new", 99),
                                       (None, "nokey", 30)]


def test_rewrite_buckets_touches_only_affected_buckets(spark, scratch):
    path = f"{scratch}/t"
    rows = [(i, f"v{i}") for i in range(40)]
    df = spark.createDataFrame(rows, "k long, v string")
    L.write_table(df, path, "overwrite", "k", buckets=8)
    schema = df.schema
    changed = spark.createDataFrame([(3, "new3"), (100, "v100")], "k long, v string")
    L.rewrite_buckets(spark, path, schema, "k", changed.select("k"),
                      lambda affected: upsert(affected, changed, "k"))
    got = {r["k"]: r["v"] for r in L.read_written(spark, path, schema).collect()}
    expected = {i: f"v{i}" for i in range(40)} | {3: "new3", 100: "v100"}
    assert got == expected


def _seed(spark, scratch):
    """Exported orders stored in one file, in this row order."""
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, 1000, 5, 1, Decimal("2.00"), t),
        (2, 1001, 6, 2, Decimal("3.00"), t),
        (1, 1000, 5, 2, Decimal("2.00"), t),      # re-export of 1: the last row wins
        (3, 1002, None, 0, None, t),              # odd row: no customer, no price, quantity 0
        (None, 1003, 7, 1, Decimal("1.00"), t),   # no id: never merged
    ]
    path = f"{scratch}/seed_orders.parquet"
    spark.createDataFrame(rows, SEED_ORDERS).coalesce(1).write.parquet(path)
    return spark.read.schema(SEED_ORDERS).parquet(path)


def test_clean_orders_keeps_last_row_and_positive_quantities(spark, scratch):
    out = {r["order_id"]: r for r in loading.clean_orders_frame(_seed(spark, scratch)).collect()}
    assert set(out) == {1, 2}
    assert out[1]["quantity"] == 2 and out[1]["order_total"] == Decimal("4.00")


def test_sales_upsert_is_idempotent_and_keeps_load_times(spark, scratch):
    target_path = f"{scratch}/sales"
    t0 = dt.datetime(2023, 1, 1)
    ledger = spark.createDataFrame(
        [(1, 5, 1000, 9, Decimal("9.00"), Decimal("81.00"), t0, t0),
         (1, 5, 1000, 9, Decimal("9.00"), Decimal("81.00"), t0, t0),
         (9, 5, 1000, 1, Decimal("1.00"), Decimal("1.00"), t0, t0),
         (None, 5, 1000, 1, Decimal("1.00"), None, t0, t0)], SALES)
    L.write_table(ledger, target_path, "overwrite", "order_id", 8)
    staging = loading.staged_orders(_seed(spark, scratch))
    load = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    loading.upsert_sales(spark, staging, target_path, load_time=load)
    once = sorted(tuple(r) for r in L.read_written(spark, target_path, SALES).fillna(-1, ["order_id"]).collect())
    loading.upsert_sales(spark, staging, target_path, load_time=load)
    twice = sorted(tuple(r) for r in L.read_written(spark, target_path, SALES).fillna(-1, ["order_id"]).collect())
    assert once == twice
    by_id = {}
    for r in once:
        by_id.setdefault(r[0], []).append(r)
    assert len(by_id[1]) == 2 and all(r[3] == 2 and r[7] == t0 for r in by_id[1])
    assert by_id[3][0][5] is None and by_id[3][0][7] == dt.datetime(2025, 1, 1)
    assert by_id[9][0][3] == 1 and -1 in by_id


def test_bucket_reads_are_partition_filters(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(i, f"v{i}") for i in range(40)], "k long, v string")
    L.write_table(df, path, "overwrite", "k", buckets=8)
    only = L.touched_buckets(spark.createDataFrame([(3,), (5,)], "k long"), "k", 8)
    read = L.read_buckets(spark, path, df.schema, only)
    plan = read._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "_bucket" in partition_filters
    assert sorted(r["k"] for r in read.collect() if r["k"] in (3, 5)) == [3, 5]
    assert read.count() < 40


def _orders(spark, ids, quantity=1):
    rows = [(i, 1000, 5, quantity, Decimal("2.00"), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)) for i in ids]
    return spark.createDataFrame(rows, TYPED_ORDERS)


def test_merges_use_the_table_s_own_bucket_count(spark, scratch):
    path = f"{scratch}/orders"
    create_orders_table(spark, path, _orders(spark, range(300)), buckets=16)
    create_orders_table(spark, path, buckets=24)  # exists: changes nothing
    upsert_orders(spark, _orders(spark, [1, 2, 300], 7), ["ingested_at"], path)
    insert_new_orders(spark, _orders(spark, [*range(20), 301], 9), ["ingested_at"], path)
    got = {r["order_id"]: r["quantity"] for r in read_orders(spark, path).collect()}
    assert read_orders(spark, path).count() == 302
    assert got == {i: 1 for i in range(300)} | {1: 7, 2: 7, 300: 7, 301: 9}


def test_a_swap_that_failed_midway_is_finished_by_the_next_merge(spark, scratch, monkeypatch):
    path = f"{scratch}/orders"
    create_orders_table(spark, path, _orders(spark, range(100)), buckets=4)

    def fail_midway(spark_, staging, target):
        shutil.rmtree(f"{target}/_bucket=1")  # the old bucket is gone, the new one not there yet
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(L, "swap_in", fail_midway)
        with pytest.raises(OSError):
            upsert_orders(spark, _orders(spark, range(50), 7), ["ingested_at"], path)
    for _ in range(2):
        insert_new_orders(spark, _orders(spark, [3, 200], 9), ["ingested_at"], path)
        got = sorted((r["order_id"], r["quantity"]) for r in read_orders(spark, path).collect())
        assert got == [(i, 7 if i < 50 else 1) for i in range(100)] + [(200, 9)]


def test_batch_upsert_totals_follow_the_transform_and_all_rows_are_staged(spark, scratch):
    _seed(spark, scratch)
    spark.createDataFrame([], SALES).write.parquet(f"{scratch}/order_ledger.parquet")
    double = lambda rows: rows.withColumn("quantity", F.col("quantity") * 2)
    out = {r["order_id"]: r for r in loading.batch_upsert(spark, scratch, f"{scratch}/run", double).collect()}
    assert out[1]["quantity"] == 4 and out[1]["order_total"] == Decimal("8.00")
    assert spark.read.parquet(f"{scratch}/run/staging/orders").count() == 5 and set(out) == {1, 2, 3}
