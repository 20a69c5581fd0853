"""Ingestion checks and their report.

Each check job reads the layers from a data folder and returns one row of
measures and a ``status``. The check runs when it is called, and one whose
tables cannot be read returns an ``ERROR`` row with null measures instead of
raising, so a report of several checks always completes.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators import fields
from orderflow.operators import quality as Q
from orderflow.session import ensure_utc, new_run_dir
from orderflow.sources.report import write_report
from orderflow.sources.tables import read_table

# Reference time of the landing and run checks over the bundled tables.
LANDING_AS_OF = "2025-09-15 00:00:00"
# Name of the scheduled promotion task in the run history.
PROMOTION_TASK = "INGEST_ORDERS_TASK"

_COUNTS = T.StructType([
    T.StructField("raw_count", T.LongType()), T.StructField("prod_count", T.LongType()),
    T.StructField("difference", T.LongType()), T.StructField("status", T.StringType())])
_DUPLICATES = T.StructType([
    T.StructField("raw_duplicates", T.LongType()), T.StructField("prod_duplicates", T.LongType()),
    T.StructField("status", T.StringType())])
_QUALITY = T.StructType([
    T.StructField("null_order_id", T.LongType()), T.StructField("null_product_id", T.LongType()),
    T.StructField("negative_unit_price", T.LongType()), T.StructField("total_issues", T.LongType()),
    T.StructField("status", T.StringType())])
_ACTIVITY = T.StructType([
    T.StructField("events_last_hour", T.LongType()), T.StructField("status", T.StringType())])
_RUN_STATUS = T.StructType([
    T.StructField("task_state", T.StringType()), T.StructField("last_scheduled", T.TimestampNTZType()),
    T.StructField("last_completed", T.TimestampNTZType()), T.StructField("error_message", T.StringType()),
    T.StructField("status", T.StringType())])
_BACKLOG = T.StructType([
    T.StructField("raw_count", T.LongType()), T.StructField("prod_count", T.LongType()),
    T.StructField("status", T.StringType())])


def _error_row(spark: SparkSession, schema: T.StructType) -> DataFrame:
    values = [None] * (len(schema.fields) - 1) + [Q.ERROR]
    return spark.createDataFrame([tuple(values)], schema)


def _guarded(spark: SparkSession, schema: T.StructType, build: Callable[[], DataFrame]) -> DataFrame:
    """The one row of ``build()``, or an ERROR row when its tables cannot be read."""
    try:
        df = build()
        return spark.createDataFrame(df.collect(), df.schema)
    except Exception:
        return _error_row(spark, schema)


def _layers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return (read_table(spark, data_dir, "raw_order_events"),
            read_table(spark, data_dir, "prod_orders"))


def check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """PASS when raw holds at least as many rows as production, else FAIL."""
    return _guarded(spark, _COUNTS, lambda: Q.check_counts(*_layers(spark, data_dir)))


def check_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """WARN when raw rows wait for promotion or raw is empty beside production."""
    return _guarded(spark, _BACKLOG, lambda: Q.check_backlog(*_layers(spark, data_dir)))


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """PASS when raw event ids and production order ids are unique."""
    return _guarded(spark, _DUPLICATES, lambda: Q.check_duplicates(*_layers(spark, data_dir)))


def check_quality(spark: SparkSession, data_dir: str, root: str = "$.order") -> DataFrame:
    """PASS when no raw payload has a null id, null product or negative price."""
    return _guarded(spark, _QUALITY,
                    lambda: Q.check_quality(_layers(spark, data_dir)[0], root))


def check_activity(spark: SparkSession, data_dir: str, as_of=LANDING_AS_OF, hours: float = 1) -> DataFrame:
    """PASS when raw events landed in the hour before ``as_of``, else WARN."""
    as_of = as_of or datetime.now(timezone.utc).replace(tzinfo=None)
    return _guarded(spark, _ACTIVITY,
                    lambda: Q.check_activity(_layers(spark, data_dir)[0], as_of, hours))


def check_run_status(spark: SparkSession, data_dir: str, task_name: str = PROMOTION_TASK) -> DataFrame:
    """PASS when the promotion task's newest run succeeded."""
    def build():
        ensure_utc(spark)
        return Q.check_run_status(read_table(spark, data_dir, "task_history"), task_name)
    return _guarded(spark, _RUN_STATUS, build)


def latest_run(spark: SparkSession, data_dir: str, task_name: str = PROMOTION_TASK) -> DataFrame:
    """The promotion task's newest run: state, scheduled and completed time, error."""
    ensure_utc(spark)
    return Q.latest_run(read_table(spark, data_dir, "task_history"), task_name)


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated event ids in raw and repeated order ids in production."""
    raw, prod = _layers(spark, data_dir)
    return Q.duplicate_key_count([("raw_order_events", raw, "event_id"),
                                  ("prod_orders", prod, "order_id")])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order id repeated in production, with its row count."""
    return Q.duplicate_keys(_layers(spark, data_dir)[1], "order_id")


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event id repeated in raw, with its row count."""
    return Q.duplicate_keys(_layers(spark, data_dir)[0], "event_id")


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and first and last load time of the raw and production layers."""
    return Q.layer_profile(*_layers(spark, data_dir))


def payload_issues(spark: SparkSession, data_dir: str, root: str = "$.order") -> DataFrame:
    """Raw events with a null order id, a null product id or a negative price."""
    return Q.payload_issues(_layers(spark, data_dir)[0], root)


def order_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders with a null key, negative price or non-positive quantity."""
    return Q.order_quality(_layers(spark, data_dir)[1])


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders whose product or customer is not in the seeds."""
    ensure_utc(spark)
    return Q.fk_orphans(read_table(spark, data_dir, "prod_orders"),
                        read_table(spark, data_dir, "seed_products"),
                        read_table(spark, data_dir, "seed_customers"))


def ingestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events, production orders, distinct ids and revenue in one row."""
    return Q.ingestion_summary(*_layers(spark, data_dir))


def _run_check(build: Callable[[], DataFrame]) -> dict:
    """Run one check now; a failure while running it becomes an ERROR result."""
    try:
        row = build().first()
        return {k: (v.isoformat() if isinstance(v, datetime) else v)
                for k, v in row.asDict().items()}
    except Exception as exc:
        return {"status": Q.ERROR, "error": str(exc)}


def build_report(spark: SparkSession, data_dir: str, run_time: datetime | None = None,
                 as_of=LANDING_AS_OF, task_name: str = PROMOTION_TASK) -> dict:
    """Run every check and the summary; the report's overall status follows them.

    The report holds ``timestamp``, ``checks`` (each check's measures and
    status, in report order), ``summary`` and ``status``. Only one small row
    per check reaches the driver. ``as_of=None`` checks activity against now.
    """
    run_time = run_time or datetime.now(timezone.utc).replace(tzinfo=None)
    plan: dict[str, Callable[[], DataFrame]] = {
        "raw_vs_prod_counts": lambda: check_counts(spark, data_dir),
        "duplicates": lambda: check_duplicates(spark, data_dir),
        "data_quality": lambda: check_quality(spark, data_dir),
        "recent_activity": lambda: check_activity(spark, data_dir, as_of=as_of),
        "task_status": lambda: check_run_status(spark, data_dir, task_name),
    }
    plan["_summary"] = lambda: ingestion_summary(spark, data_dir)
    # The checks are independent Spark jobs; submitting them from threads lets
    # the scheduler run their tasks side by side.
    with ThreadPoolExecutor(max_workers=len(plan)) as pool:
        futures = {name: pool.submit(_run_check, build) for name, build in plan.items()}
        results = {name: f.result() for name, f in futures.items()}
    summary = results.pop("_summary")
    summary.pop("status", None)
    summary = {k: (str(v) if v is not None and not isinstance(v, (int, float, str)) else v)
               for k, v in summary.items()}
    status = Q.overall_status([c["status"] for c in results.values()])
    return {"timestamp": run_time.isoformat(), "checks": results,
            "summary": summary, "status": status}


def report_rows(spark: SparkSession, report: dict) -> DataFrame:
    rows = [(name, check["status"]) for name, check in report["checks"].items()]
    rows.append(("overall", report["status"]))
    return spark.createDataFrame(rows, "check_name string, status string")


def validation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all checks and the summary, save the report and return each status.

    Six rows: one per check and ``overall``, which is FAIL when any check
    is FAIL or ERROR (WARN does not fail it). The whole report, measures
    included, is saved as JSON under ``out_dir`` (a fresh folder under the
    work root by default).
    """
    report = build_report(spark, data_dir)
    write_report(spark, report, out_dir or new_run_dir(spark, "validation_report"))
    return report_rows(spark, report)


def report_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the report, save it as JSON named by run time and read it back."""
    report = build_report(spark, data_dir)
    path = write_report(spark, report, out_dir or new_run_dir(spark, "report_write"))
    return spark.read.json(path).select(
        F.col("timestamp"), F.col("status"),
        F.to_json("checks").alias("checks"), F.to_json("summary").alias("summary"))


def task_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per task by outcome, last scheduled time and run durations."""
    ensure_utc(spark)
    return Q.task_run_summary(read_table(spark, data_dir, "task_history"))


def task_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outage of the scheduled tasks, open ones without a recovery time."""
    ensure_utc(spark)
    return Q.task_outages(read_table(spark, data_dir, "task_history"))


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that raw event payloads hold, with its kinds of value and when each was seen."""
    ensure_utc(spark)
    return fields.payload_fields(read_table(spark, data_dir, "raw_order_events"))
