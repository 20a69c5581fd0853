"""Dashboard figures on small orders, and the shape of their physical plans."""

import datetime as dt
from decimal import Decimal

from orderflow.operators import analytics as A
from orderflow.plans import dashboard
from orderflow.schemas import SEED_CUSTOMERS, SEED_PRODUCTS, TYPED_ORDERS

AS_OF = dt.datetime(2025, 9, 1)


def orders(spark, rows):
    return spark.createDataFrame(rows, TYPED_ORDERS)


def order(i, pid, qty, price, sold, cid=1):
    return (i, pid, cid, qty, Decimal(price), sold, sold)


def products(spark, ids):
    return spark.createDataFrame([(p, f"p{p}", "Beauty", Decimal("1.00"), 1) for p in ids], SEED_PRODUCTS)


def test_equal_revenue_puts_lower_id_first(spark):
    rows = [order(1, 1003, 1, "10.00", AS_OF), order(2, 1001, 2, "5.00", AS_OF),
            order(3, 1002, 1, "3.00", AS_OF), order(4, 9999, 100, "1.00", AS_OF)]  # 9999: not in catalogue
    sales = A.product_sales(orders(spark, rows), products(spark, [1001, 1002, 1003]))
    top = A.top_products(sales, k=2).collect()
    assert [(r["rank"], r["product_id"]) for r in top] == [(1, 1001), (2, 1003)]


def test_cutoffs_keep_boundary_and_later_rows(spark):
    rows = [order(1, 1, 1, "1.00", AS_OF - dt.timedelta(hours=24)),
            order(2, 1, 1, "1.00", AS_OF - dt.timedelta(hours=24, seconds=1)),
            order(3, 1, 1, "1.00", AS_OF + dt.timedelta(days=3)),
            order(4, 1, 1, "1.00", dt.datetime(2025, 8, 25)),
            order(5, 1, 1, "1.00", dt.datetime(2025, 8, 24, 23, 59, 59))]
    df = orders(spark, rows)
    assert sorted(r["order_id"] for r in A.trailing_hours(df, AS_OF, 24).collect()) == [1, 3]
    daily = A.daily_orders(df, AS_OF, 7).collect()
    assert [str(r["order_date"]) for r in daily] == ["2025-08-25", "2025-08-30", "2025-08-31", "2025-09-04"]


def test_kpis_count_repeats_and_orphans(spark):
    rows = [order(1, 1, 2, "1.50", AS_OF, cid=7)] * 2 + [order(2, 2, 1, "-1.00", AS_OF, cid=8)]
    k = A.kpis(orders(spark, rows)).first()
    assert (k["total_orders"], k["total_revenue"], k["unique_customers"], k["unique_products"]) == \
        (3, Decimal("5.00"), 2, 2)


def test_recent_orders_limit_applies_after_joins(spark):
    rows = [order(i, 1, 1, "1.00", AS_OF - dt.timedelta(minutes=i), cid=(1 if i % 2 else 99)) for i in range(40)]
    cust = spark.createDataFrame([(1, "Ann", "a@x", None, None)], SEED_CUSTOMERS)
    out = A.recent_orders(orders(spark, rows), cust, products(spark, [1]), AS_OF).collect()
    assert len(out) == 20 and all(r["customer_id"] == 1 for r in out)
    assert [r["rn"] for r in out] == list(range(1, 21))


def test_plans_stay_in_the_jvm_and_push_filters(spark, sf001):
    recent = dashboard.recent_orders(spark, sf001)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan or "TakeOrderedAndProject" in recent._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(sold_at), GreaterThanOrEqual(sold_at," in plan
    top = dashboard.top_products(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top or "TakeOrderedAndProject" in \
        dashboard.top_products(spark, sf001)._jdf.queryExecution().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = dashboard.dashboard_kpis(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_id:bigint,customer_id:bigint,quantity:bigint,unit_price:decimal(10,2)>" in plan


def test_approximate_kpis_stay_within_five_percent(spark, sf001):
    exact = dashboard.dashboard_kpis(spark, sf001).first()
    approx = dashboard.kpis_approx(spark, sf001).first()
    assert approx["total_orders"] == exact["total_orders"] and approx["total_revenue"] == exact["total_revenue"]
    for col in ("unique_customers", "unique_products"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]


def test_approximate_top_products_meet_the_error_bounds(spark, sf001):
    exact = {r["product_id"]: float(r["total_revenue"]) for r in dashboard.product_sales(spark, sf001).collect()}
    kth = sorted(exact.values(), reverse=True)[4]
    top = dashboard.top_products_approx(spark, sf001).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    for r in top:
        assert abs(r["est_revenue"] - exact[r["product_id"]]) <= 0.01 * abs(exact[r["product_id"]])
        assert exact[r["product_id"]] >= 0.99 * kth


def test_full_listing_is_in_the_order_of_the_top_rows(spark):
    rows = [order(i, 1, 1, "1.00", AS_OF - dt.timedelta(minutes=i % 17)) for i in range(200)]
    df = orders(spark, rows).repartition(5)
    full = A.latest_orders(df, limit=None).collect()
    assert len(full) == 200 and full[0].asDict().keys() == set(df.columns)
    keys = [(-r["sold_at"].timestamp(), r["order_id"]) for r in full]
    assert keys == sorted(keys)
    top = A.latest_orders(df, limit=10).collect()
    assert [tuple(r)[1:] for r in top] == [tuple(r) for r in full[:10]]
