"""Validation reports saved as JSON documents named by run time."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import SparkSession


def report_name(run_time: datetime, prefix: str = "validation_report") -> str:
    """``<prefix>_YYYYMMDD_HHMMSS.json``."""
    return f"{prefix}_{run_time.strftime('%Y%m%d_%H%M%S')}.json"


def write_report(spark: SparkSession, report: dict, out_dir: str,
                 prefix: str = "validation_report") -> str:
    """Save ``report`` as one JSON line under ``out_dir``; returns its path.

    The document is written through Spark, so ``out_dir`` may be any
    Hadoop-compatible location. An existing report of the same second is
    never overwritten.
    """
    run_time = datetime.fromisoformat(report["timestamp"])
    path = f"{out_dir.rstrip('/')}/{report_name(run_time, prefix)}"
    text = json.dumps(report, sort_keys=True, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)
    return path
