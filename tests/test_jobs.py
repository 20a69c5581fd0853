"""Every named job runs over the tables with nulls, repeats and hot keys."""

import os

import pytest

from orderflow.plans.jobs import JOBS


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_tables(spark, odd, name):
    df = JOBS[name](spark, odd)
    rows = df.collect()
    assert df.columns and all(len(r) == len(df.columns) for r in rows)


READ_ONLY = ["dashboard_kpis", "kpis_extended", "product_sales", "top_products", "recent_orders",
             "daily_orders", "orders_enriched", "check_duplicates", "check_quality", "payload_issues",
             "promotion_rejects", "message_rejects", "envelope_check", "ingest_rates", "fk_orphans",
             "clean_orders", "ingestion_summary", "task_run_summary"]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plans_have_no_python_functions(spark, odd, name):
    plan = JOBS[name](spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython",
                                             "FlatMapGroupsInPandas", "MapInPandas"))
