"""Seed files: headed CSV exports of the order-flow tables.

Exports write ``sold_at`` as ISO-8601 text with microseconds and ``Z`` and
round ``unit_price`` to cents. Reads always pass an explicit schema. Wall times
are written and read by that pattern, so the session's time zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.timefmt import ISO_MICROS_Z


LANE = "lane"
TIMES = {"timestampNTZFormat": ISO_MICROS_Z}


def csv_export(df: DataFrame, path: str, rows_per_file: int | None = None, order: list[str] | None = None,
               lanes: int | None = None) -> None:
    """Write ``df`` as headed CSV at ``path``, replacing what was there.

    ``rows_per_file`` caps the rows of each file, which bounds what a
    streaming read of the export takes per trigger; the rows are spread
    evenly over ``ceil(rows / rows_per_file)`` files so each file is close
    to the cap rather than one small file per input task.

    With ``order``, rows follow those columns, which are not written, from file to
    file in name order; each file is still written by a task of its own.

    With ``lanes``, the files are dealt over at most so many folders, ``lane=0`` and so on.
    """
    if rows_per_file:
        total = df.count()
        df = df.repartition(max(1, -(-total // rows_per_file)))
    if order:
        df = df.orderBy(*order).drop(*order)
    cols = [F.round(F.col(f.name), 2).alias(f.name) if f.name == "unit_price" else F.col(f.name) for f in df.schema.fields]
    if lanes:
        cols.append(F.pmod(F.spark_partition_id(), F.lit(lanes)).alias(LANE))
    writer = df.select(*cols).write.mode("overwrite").options(header="true", **TIMES)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    if lanes:
        writer = writer.partitionBy(LANE)
    writer.csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Batch read of a headed CSV seed with ``schema``."""
    return spark.read.schema(schema).options(header="true", **TIMES).csv(path)


def csv_scan_stream(spark: SparkSession, path: str, schema: T.StructType,
                    max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming read of a headed CSV folder, at most ``max_files_per_trigger`` files a batch."""
    return spark.readStream.schema(schema).options(header="true", maxFilesPerTrigger=max_files_per_trigger, **TIMES).csv(path)
