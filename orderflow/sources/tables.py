"""Parquet tables of the order flow.

A data folder holds one ``<name>.parquet`` per table (a file or a folder of
files). Reads always pass the table's schema, so a scan never infers types
and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.schemas import TABLES


# Files that one micro-batch of a stream takes at most, so a first run over a large table has bounded batches.
FILES_PER_TRIGGER = 64


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Batch read of table ``name`` from ``data_dir`` with its known schema.

    The raw events table keeps its payload as stored, JSON text or variant
    (as the streaming ingest writes it); readers parse text when needed.
    """
    if name == "raw_order_events" and schema is None:
        return read_raw_events(spark, table_path(data_dir, name))
    schema = schema or TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw events with ``event_id, event_type, payload, created_at``; the
    payload type is taken from the files (text or variant)."""
    stored = spark.read.parquet(path)
    payload_type = stored.schema["payload"].dataType if "payload" in stored.columns else T.StringType()
    fields = [f if f.name != "payload" else T.StructField("payload", payload_type) for f in TABLES["raw_order_events"].fields]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The streaming file source wants a folder or a glob, while a stored table
    may be a single file; bracketing the last character keeps the match exact.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Append stream over the Parquet files of a table (new files only).

    The source's offsets live in the query checkpoint, so a restarted query
    reads only files it has not consumed yet, and a trigger without new files
    runs no batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: where each row sits in the stored files.

    Ordering by ``(_file, _row)`` follows the files' own row order, which is
    what "the row appearing last in the file" refers to.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))
