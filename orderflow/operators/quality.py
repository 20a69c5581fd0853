"""Data-quality checks of the raw and production layers.

Each check returns a one-row DataFrame of measures plus a ``status``
(PASS, WARN or FAIL), so checks compose lazily and a report can run them
one by one. Checks that combine two tables tag the rows of each, union
them and aggregate once, instead of joining one-row results.

Duplicate checks count keys, not surplus rows: ``groupBy(key)`` with a
partial aggregation before the shuffle, so a key repeated millions of times
still costs one row per task before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import jsonpaths as J
from orderflow.functions.timefmt import hours_before
from orderflow.operators.analytics import REVENUE_TYPE, line_total
from orderflow.operators.events import payload_variant

PASS, WARN, FAIL, ERROR = "PASS", "WARN", "FAIL", "ERROR"

# Payload rule names, in report order.
ISSUE_NULL_ORDER_ID = "NULL order_id"
ISSUE_NULL_PRODUCT_ID = "NULL product_id"
ISSUE_NEGATIVE_PRICE = "Negative unit_price"


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Every non-null ``key`` value held by two or more rows, with its row count."""
    return (
        df.select(key).filter(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def duplicate_key_count(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """For each ``(table_name, df, key)``, how many key values repeat.

    A global aggregate yields one row even when nothing repeats, so every
    table gets its row.
    """
    out = None
    for name, df, key in tables:
        part = duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("duplicate_keys")).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "duplicate_keys")
        out = part if out is None else out.unionByName(part)
    return out


def layer_profile(raw: DataFrame, prod: DataFrame) -> DataFrame:
    """Row count and earliest/latest load time of the raw and production layers."""
    def profile(name: str, df: DataFrame, col: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min(col).alias("earliest_record"),
            F.max(col).alias("latest_record"),
        ).select(F.lit(name).alias("table_name"), "record_count", "earliest_record", "latest_record")
    return profile("Raw Events", raw, "created_at").unionByName(
        profile("Production Orders", prod, "ingested_at"))


def payload_issue_counts(raw: DataFrame, root: str = "$.order") -> DataFrame:
    """One pass over raw events counting the three payload rules.

    ``root`` is the path of the order inside the payload: ``$.order`` for
    envelopes, ``$`` for bare orders. A missing or JSON-null id counts as
    null (so do payloads without an order object); a price counts as
    negative after rounding half up to cents, and an unconvertible or
    overflowing price does not count.
    """
    parsed = raw.select(payload_variant(raw).alias("_v"))
    p = F.col("_v")
    return parsed.agg(
        F.count_if(J.member_is_null(p, f"{root}.id")).alias("null_order_id"),
        F.count_if(J.member_is_null(p, f"{root}.product_id")).alias("null_product_id"),
        F.count_if(J.as_money(p, f"{root}.unit_price") < 0).alias("negative_unit_price"),
    )


def issues_as_rows(counts: DataFrame) -> DataFrame:
    """Turn the three issue counts into ``(issue_type, issue_count)`` rows."""
    def row(name: str, col: str) -> Column:
        return F.struct(F.lit(name).alias("issue_type"),
                        F.col(col).cast("bigint").alias("issue_count"))
    return counts.select(F.inline(F.array(
        row(ISSUE_NULL_ORDER_ID, "null_order_id"),
        row(ISSUE_NULL_PRODUCT_ID, "null_product_id"),
        row(ISSUE_NEGATIVE_PRICE, "negative_unit_price"),
    )))


def payload_issues(raw: DataFrame, root: str = "$.order") -> DataFrame:
    """Always three rows of ``issue_type, issue_count``; one event may count in several."""
    return issues_as_rows(payload_issue_counts(raw, root))


def order_quality(orders: DataFrame) -> DataFrame:
    """Typed orders with a null key, a negative price or a non-positive quantity."""
    counts = orders.agg(
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(F.col("unit_price") < 0).alias("negative_unit_price"),
        F.count_if(F.col("quantity") <= 0).alias("non_positive_quantity"),
    )
    return counts.withColumn(
        "total_issues",
        F.col("null_order_id") + F.col("negative_unit_price") + F.col("non_positive_quantity"))


def fk_orphans(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose product or customer is missing from the dimensions.

    Two left joins against the dimension keys mark each order; repeated
    order rows each give a row. Dimension keys are unique, so the joins do
    not multiply rows.
    """
    pk = products.select("product_id", F.lit(True).alias("_has_product"))
    ck = customers.select("customer_id", F.lit(True).alias("_has_customer"))
    marked = (
        orders.select("order_id", "product_id", "customer_id")
        .join(pk, "product_id", "left")
        .join(ck, "customer_id", "left")
        .select(
            "order_id", "product_id", "customer_id",
            F.col("_has_product").isNull().alias("missing_product"),
            F.col("_has_customer").isNull().alias("missing_customer"),
        )
    )
    return marked.filter(F.col("missing_product") | F.col("missing_customer"))


def latest_run(runs: DataFrame, task_name: str) -> DataFrame:
    """Newest run of ``task_name``: latest scheduled, then latest completed
    (a run still without a completion time first), then state ascending.
    Zero rows when the task never ran."""
    order = [
        F.col("scheduled_time").desc_nulls_last(),
        F.col("completed_time").desc_nulls_first(),
        F.col("state").asc_nulls_last(),
    ]
    return (
        runs.filter(F.col("task_name") == F.lit(task_name))
        .orderBy(*order).limit(1)
        .select(
            F.col("state").alias("task_state"),
            F.col("scheduled_time").alias("last_scheduled"),
            F.col("completed_time").alias("last_completed"),
            "error_message",
        )
    )


def ingestion_summary(raw: DataFrame, prod: DataFrame) -> DataFrame:
    """Raw events, production orders, distinct customers and products, revenue.

    Revenue over no rows is reported as 0. The raw count is a scalar
    subquery, so raw rows never enter the distinct-count aggregation.
    """
    return prod.agg(
        F.count(F.lit(1)).alias("prod_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        F.coalesce(F.sum(line_total()).cast(REVENUE_TYPE), F.lit(0).cast(REVENUE_TYPE)).alias("total_revenue"),
    ).select(_count_rows(raw).scalar().alias("raw_events"), "prod_orders", "unique_customers",
             "unique_products", "total_revenue")


def _row_counts(raw: DataFrame, prod: DataFrame) -> DataFrame:
    return _count_rows(prod).select(_count_rows(raw).scalar().alias("raw_count"), F.col("n").alias("prod_count"))


def check_counts(raw: DataFrame, prod: DataFrame) -> DataFrame:
    """PASS when the raw layer holds at least as many rows as production."""
    counts = _row_counts(raw, prod)
    return counts.select(
        "raw_count", "prod_count",
        (F.col("raw_count") - F.col("prod_count")).alias("difference"),
        F.when(F.col("raw_count") >= F.col("prod_count"), PASS).otherwise(FAIL).alias("status"),
    )


def check_backlog(raw: DataFrame, prod: DataFrame) -> DataFrame:
    """WARN when raw rows wait for promotion, or production has rows but raw none."""
    counts = _row_counts(raw, prod)
    waiting = (F.col("raw_count") > F.col("prod_count")) | (
        (F.col("raw_count") == 0) & (F.col("prod_count") > 0))
    return counts.select("raw_count", "prod_count",
                         F.when(waiting, WARN).otherwise(PASS).alias("status"))


def check_duplicates(raw: DataFrame, prod: DataFrame) -> DataFrame:
    """PASS when event ids (raw) and order ids (production) are unique."""
    counts = _count_rows(duplicate_keys(prod, "order_id")).select(
        _count_rows(duplicate_keys(raw, "event_id")).scalar().alias("raw_duplicates"),
        F.col("n").alias("prod_duplicates"))
    ok = (F.col("raw_duplicates") == 0) & (F.col("prod_duplicates") == 0)
    return counts.withColumn("status", F.when(ok, PASS).otherwise(FAIL))


def check_quality(raw: DataFrame, root: str = "$.order") -> DataFrame:
    """PASS when no raw payload breaks a payload rule."""
    counts = payload_issue_counts(raw, root)
    total = F.col("null_order_id") + F.col("null_product_id") + F.col("negative_unit_price")
    return counts.select(
        "null_order_id", "null_product_id", "negative_unit_price",
        total.alias("total_issues"),
        F.when(total == 0, PASS).otherwise(FAIL).alias("status"),
    )


def check_activity(raw: DataFrame, as_of: datetime | str, hours: float = 1) -> DataFrame:
    """PASS when raw events landed in the last ``hours`` before ``as_of``, else WARN."""
    recent = raw.filter(F.col("created_at") >= hours_before(as_of, hours))
    counted = recent.agg(F.count(F.lit(1)).alias("events_last_hour"))
    return counted.withColumn(
        "status", F.when(F.col("events_last_hour") > 0, PASS).otherwise(WARN))


def check_run_status(runs: DataFrame, task_name: str) -> DataFrame:
    """PASS when the newest run of ``task_name`` succeeded; ERROR without runs.

    The newest run (at most one row) is folded by a global aggregate, which
    yields one row even when the task never ran.
    """
    newest = latest_run(runs, task_name).agg(
        F.first("task_state").alias("task_state"),
        F.first("last_scheduled").alias("last_scheduled"),
        F.first("last_completed").alias("last_completed"),
        F.first("error_message").alias("error_message"),
        F.count(F.lit(1)).alias("_runs"),
    )
    status = (
        F.when(F.col("_runs") == 0, ERROR)
        .when(F.col("task_state") == "SUCCEEDED", PASS)
        .otherwise(FAIL)
    )
    return newest.select("task_state", "last_scheduled", "last_completed",
                         "error_message", status.alias("status"))


def overall_status(statuses: Sequence[str]) -> str:
    """FAIL when any check failed or could not run; WARN never fails a report."""
    return FAIL if any(s in (FAIL, ERROR) for s in statuses) else PASS


def raw_order_id(v: Column) -> Column:
    """Order id carried by a parsed raw payload: ``order.id`` of an envelope,
    ``id`` of a bare order, as an integer; NULL when it does not convert."""
    return F.when(J.member(v, "$.order").isNull(), J.as_long(v, "$.id")) \
        .otherwise(J.as_long(v, "$.order.id"))


def ingest_rates(prod: DataFrame, raw: DataFrame) -> DataFrame:
    """Orders promoted per minute and the mean delay from first landing to promotion.

    The first landing time per order id is a grouped minimum over the raw
    events (partial aggregation folds a hot id inside each task), joined to
    the typed orders on the id. Orders without a raw match count in
    ``orders`` but not in the mean delay.
    """
    parsed = raw.select(payload_variant(raw).alias("_v"), "created_at")
    first_landed = (
        parsed.select(raw_order_id(F.col("_v")).alias("order_id"), "created_at")
        .groupBy("order_id").agg(F.min("created_at").alias("_first_landed"))
    )  # the NULL id group is one row and never matches an order
    promoted = prod.select("order_id", "ingested_at").filter(F.col("ingested_at").isNotNull())
    # Delays are summed as exact microsecond counts; only the final mean is a double.
    delay_us = F.timestamp_diff("MICROSECOND", F.col("_first_landed"), F.col("ingested_at"))
    per_minute = (
        promoted.join(first_landed, "order_id", "left")
        .groupBy(F.date_trunc("minute", "ingested_at").cast("timestamp_ntz").alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(delay_us).alias("_delay_us"),
             F.count(delay_us).alias("_matched"))
    )
    mean = F.when(F.col("_matched") > 0,
                  F.col("_delay_us").cast("double") / F.col("_matched").cast("double") / F.lit(1e6))
    return per_minute.select("minute_start", "orders", mean.alias("avg_delay_seconds"))


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Rejected topic messages per topic partition and reason."""
    return rejects.groupBy("partition", "reason").agg(F.count(F.lit(1)).alias("messages"))


def task_run_summary(runs: DataFrame) -> DataFrame:
    """Per task: runs by state, last scheduled time and run durations.

    Durations (completion minus schedule) are summed as exact microseconds
    over runs that completed; the mean is the only floating-point step.
    """
    duration_us = F.timestamp_diff("MICROSECOND", F.col("scheduled_time"), F.col("completed_time"))
    state = F.col("state")
    agg = runs.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(state == "SUCCEEDED").alias("succeeded"),
        F.count_if(state == "FAILED").alias("failed"),
        F.count_if(state == "SKIPPED").alias("skipped"),
        F.count_if(state == "CANCELLED").alias("cancelled"),
        F.count_if(state == "EXECUTING").alias("executing"),
        F.max("scheduled_time").alias("last_scheduled"),
        F.sum(duration_us).alias("_us"),
        F.count(duration_us).alias("_completed"),
        F.max(duration_us).alias("_max_us"),
    )
    mean = F.when(F.col("_completed") > 0,
                  F.col("_us").cast("double") / F.col("_completed").cast("double") / F.lit(1e6))
    return agg.select("task_name", "runs", "succeeded", "failed", "skipped", "cancelled", "executing",
                      "last_scheduled", mean.alias("avg_duration_seconds"),
                      (F.col("_max_us").cast("double") / F.lit(1e6)).alias("max_duration_seconds"))


def task_outages(runs: DataFrame) -> DataFrame:
    """Each task's outages: from the first failed run to the next success, with the number of failures and the first error.

    Failed runs with the same next success are one outage. The next success is
    looked for within the run's month, then in the months after it, so a task that
    runs every minute is spread over tasks of Spark. At equal times a failure comes
    before a success; other states don't count.
    """
    runs = runs.where(F.col("state").isin("FAILED", "SUCCEEDED")).withColumn("month", F.trunc("scheduled_time", "month"))
    success = F.when(F.col("state") == "SUCCEEDED", F.col("scheduled_time"))
    months = runs.groupBy("task_name", "month").agg(F.min(success).alias("first_success"))
    later = Window.partitionBy("task_name").orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    months = months.select("task_name", "month", F.min("first_success").over(later).alias("later_success"))
    rest = Window.partitionBy("task_name", "month").orderBy("scheduled_time").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    failed = runs.withColumn("next_success", F.min(success).over(rest)).where("state = 'FAILED'").join(months, ["task_name", "month"])
    outages = failed.groupBy("task_name", F.coalesce("next_success", "later_success").alias("recovered_at")).agg(
        F.min("scheduled_time").alias("started_at"), F.count("*").alias("failed_runs"),
        F.min(F.struct("scheduled_time", F.col("error_message").isNull(), "error_message")).alias("first"))
    return outages.select("task_name", "started_at", "recovered_at", "failed_runs", F.col("first.error_message").alias("first_error"))
