"""Intermediate tables of multi-step jobs.

A job that needs a result more than once writes it as Parquet under the
session's ``spark.checkpoint.dir`` (shared storage on a cluster) and reads it
back. That cuts the lineage, so a lost executor costs only the tasks that
read the table, and the shuffle files behind it can go at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from orderflow.session import new_run_dir
from orderflow.sources.layers import remove_own_folder

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` until the end of the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _write(parts: tuple[DataFrame, ...], path: str) -> DataFrame:
    spark = parts[0].sparkSession
    with setting(spark, DROP_SHUFFLES, "true"):
        for part in parts:
            part.write.mode("append").parquet(path)
    return spark.read.schema(parts[0].schema).parquet(path)


def stored(df: DataFrame, job: str, *more: DataFrame) -> DataFrame:
    """``df`` written once under a new folder named after ``job``, and read back.

    ``more`` are further parts of the same table. They are written one after another,
    so that the disk holds the shuffle files of one part at a time.
    """
    return _write((df, *more), f"{new_run_dir(df.sparkSession, job)}/table")


@contextmanager
def stored_meanwhile(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """As ``stored``, but the table is removed at the end of the block."""
    folder = new_run_dir(df.sparkSession, job)
    try:
        yield _write((df,), f"{folder}/table")
    finally:
        remove_own_folder(df.sparkSession, folder)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def schema_with(df: DataFrame, **added: DataType) -> StructType:
    """The schema of ``df`` with further columns."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in added.items())])
